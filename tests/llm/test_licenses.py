"""Licence wordings in texts, and runs of shared words against a brute-force search."""

import random

import pytest

from syncforge.llm.license_texts import WORDINGS
from syncforge.llm.licenses import MIN_RUN, SuffixAutomaton, scan

BSD = WORDINGS["bsd-3-clause"][0]
NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License"); see LICENSE': "apache",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.": "mpl",
    BSD: "bsd-3-clause",
    BSD.replace(BSD[BSD.index("3. Neither"):BSD.index("This software is")], ""): "bsd-2-clause",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 3 of the License, or any later version.": "gpl,lgpl",
    "Released under the MIT License. Parts are licensed under the Apache License, Version 2.0.": "apache,mit",
    "The licence of this work is a matter of taste, and the terms of the public are free.": "",
}


@pytest.mark.parametrize("text", NOTICES)
def test_notices(text):
    for around in ("", "Some words before it. "):
        found, = scan([(around + text + around).encode()])
        assert found["labels"] == NOTICES[text]
        assert found["score"] > 0.7 or not found["labels"]


def test_every_wording_has_its_own_label():
    texts = [(label, text) for label, several in WORDINGS.items() for text in several]
    for (label, text), found in zip(texts, scan([text.encode() for _, text in texts])):
        assert {s["label"] for s in found["spans"]} == {label} and found["score"] == 1.0, text


def _own_runs(text, sequence):
    """Start and end of the longest run up to each place that occurs in the sequence and can't be extended."""
    within = lambda run: any(sequence[i:i + len(run)] == run for i in range(len(sequence) - len(run) + 1))
    starts = [next(a for a in range(end + 1) if within(text[a:end])) for end in range(len(text) + 1)]
    return {(a, end) for end, a in enumerate(starts) if end - a >= MIN_RUN and (end == len(text) or starts[end + 1] != a)}


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        letters = rng.choice([2, 3, 5])
        some = lambda most: [rng.randrange(letters) for _ in range(rng.randrange(most))]
        sequences, text = [some(15) for _ in range(4)], some(40)
        found = SuffixAutomaton(sequences).runs(text, 0)
        for which, sequence in enumerate(sequences):
            runs = found.get(which, [])
            assert {(r.start, r.end) for r in runs} == _own_runs(text, sequence) and len(runs) == len({r.end for r in runs})
            assert all(sequence[r.at:r.at + r.end - r.start] == text[r.start:r.end] for r in runs)

"""Licence scans: which licences a text declares, and where.

All known wordings are put into one suffix automaton over words.  Reading a
text word by word, its states give the longest run of words up to here that
occurs in each wording.  Long runs in the order of a wording are chained; a
chain that covers most of the wording is a declaration, even if words were
changed or left out.  Where wordings of several licences fit one passage, the
one that explains most of its words counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from syncforge.llm.license_texts import PHRASES, WORDINGS
from syncforge.llm.words import LETTER_OR_DIGIT, in_slices, split_words

# Words that a run must have, and the share of a wording that a chain must cover.
MIN_RUN, MIN_COVERED = 3, 0.7
# How sure a phrase alone makes us.
PHRASE_SCORE = 0.5
_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))])


class Run(NamedTuple):
    """Words ``start`` to ``end`` of a text that stand in a wording from ``at`` on."""

    start: int
    end: int
    at: int


class SuffixAutomaton:
    """Every run of words of several sequences, with one place where it ends in each."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for which, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extended(last, word)
                self.ends[last].setdefault(which, end)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for which, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(which, end)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the runs of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = shorter
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _ended(self, state: int, length: int, word: int) -> Iterator[tuple[int, int, int]]:
        """Each sequence whose longest run ending here doesn't go on with ``word``; where it ends there, and its length."""
        seen: set[int] = set()
        while length >= MIN_RUN:
            onward = self.ends[self.next[state][word]] if word in self.next[state] else {}
            for which, at in self.ends[state].items():
                if which not in seen and which not in onward:
                    yield which, at, length
            seen.update(self.ends[state])
            state = self.link[state]
            length = self.length[state]

    def runs(self, words: list[int], start: int) -> dict[int, list[Run]]:
        """Each sequence's own runs that can't be extended, of ``MIN_RUN`` words or more; ``start`` is added to places."""
        found: dict[int, list[Run]] = {}
        state = length = 0
        for end, word in enumerate([*words, -1]):
            for which, at, size in self._ended(state, length, word):
                found.setdefault(which, []).append(Run(start + end - size, start + end, at - size))
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        return found


def chained(runs: list[Run], size: int) -> list[tuple[int, int, int]]:
    """Start, end and covered words of chains of runs in the order of a wording of ``size`` words."""
    best: list[tuple[int, int]] = []  # covered words up to each run, and where its chain starts
    for k, run in enumerate(runs):
        covered, start = 0, run.start
        for before, (words, first) in zip(reversed(runs[max(0, k - size):k]), reversed(best[max(0, k - size):k])):
            if run.start - before.end > size:
                break
            if before.end <= run.start and before.at + before.end - before.start <= run.at and words > covered:
                covered, start = words, first
        best.append((covered + run.end - run.start, start))
    chains: dict[int, tuple[int, int, int]] = {}
    for run, (covered, start) in zip(runs, best):
        if covered > chains.get(start, (0, 0, 0))[2]:
            chains[start] = (start, run.end, covered)
    return list(chains.values())


def best_explained(spans: list[dict], n_words: int) -> list[dict]:
    """The spans without those that overlap one of another label with more words of its wording.

    Licences share much of their wording: a notice of one covers most of its relatives' notices too.
    """
    if len({s["label"] for s in spans}) < 2:
        return spans
    labels = sorted({s["label"] for s in spans})
    owner, kept = np.full(n_words, -1, np.int16), []
    for span in sorted(spans, key=lambda s: (-s["words"], -s["covered"], s["label"], s["first_word"])):
        held, own = owner[span["first_word"]:span["end_word"]], labels.index(span["label"])
        if np.all((held == -1) | (held == own)):
            held[:] = own
            kept.append(span)
    return kept


class _Known(NamedTuple):
    vocabulary: np.ndarray  # sorted hashes of all known words
    automaton: SuffixAutomaton
    wordings: list[tuple[str, int]]  # label and number of words
    phrases: list[tuple[str, np.ndarray]]


@lru_cache(maxsize=1)
def _known() -> _Known:
    hashes = lambda text: split_words(text.encode().lower(), LETTER_OR_DIGIT).hashes
    texts = [(label, hashes(text)) for label, several in WORDINGS.items() for text in several]
    phrases = [(label, hashes(text)) for text, label in PHRASES.items()]
    vocabulary = np.unique(np.concatenate([h for _, h in texts + phrases]))
    numbered = [(label, np.searchsorted(vocabulary, h)) for label, h in texts]
    return _Known(vocabulary, SuffixAutomaton([n.tolist() for _, n in numbered]), [(label, len(n)) for label, n in numbered],
                  [(label, np.searchsorted(vocabulary, h)) for label, h in phrases])


def scan(texts: list[bytes]) -> list[dict]:
    """What each text declares."""
    known = _known()
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = split_words(b"\n".join(texts).lower(), LETTER_OR_DIGIT)  # of bytes: only A to Z change
    text_of = np.searchsorted(ends, words.starts, side="right")
    firsts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    number = np.minimum(np.searchsorted(known.vocabulary, words.hashes), len(known.vocabulary) - 1)
    number[known.vocabulary[number] != words.hashes] = -1
    found = [{"n_words": int(n), "places": [], "base": set(), "spans": []} for n in np.diff(firsts)]

    for label, phrase in known.phrases:
        at = np.arange(len(number) - len(phrase) + 1)
        for k, word in enumerate(phrase):
            at = at[number[at + k] == word]
        for place in at[text_of[at] == text_of[at + len(phrase) - 1]].tolist():
            found[text_of[place]]["places"].append(place - int(firsts[text_of[place]]))
            found[text_of[place]]["base"].add(label)

    # Runs of known words within one text; only they can hold a long match.
    breaks = np.flatnonzero((np.diff(number >= 0) != 0) | (np.diff(text_of) != 0)) + 1
    edges = np.concatenate(([0], breaks, [len(number)]))
    runs: dict[tuple[int, int], list[Run]] = {}
    for k in np.flatnonzero(np.diff(edges) >= MIN_RUN):
        a, b = int(edges[k]), int(edges[k + 1])
        if number[a] >= 0:
            text = int(text_of[a])
            for which, some in known.automaton.runs(number[a:b].tolist(), a - int(firsts[text])).items():
                runs.setdefault((text, which), []).extend(some)
    for (text, which), some in runs.items():
        label, size = known.wordings[which]
        found[text]["spans"] += [{"label": label, "first_word": a, "end_word": b, "covered": min(n / size, 1.0), "words": n}
                                 for a, b, n in chained(some, size) if n >= MIN_COVERED * size]
    for f in found:
        f["spans"] = [{name: s[name] for name in ("label", "first_word", "end_word", "covered")}
                      for s in best_explained(f["spans"], f["n_words"])]
    return [{"n_words": f["n_words"], "n_base": len(f["places"]),
             "first_word": min(f["places"], default=None), "last_word": max(f["places"], default=None),
             "base_labels": ",".join(sorted(f["base"])),
             "labels": ",".join(sorted(f["base"] | {s["label"] for s in f["spans"]})),
             "score": max([PHRASE_SCORE * bool(f["base"]), *(s["covered"] for s in f["spans"])]),
             "spans": f["spans"]} for f in found]


def declared_licenses(text: Column | str) -> Column:
    """Struct with the licences that a text declares; a null text has no words.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    phrases like "MIT License" stand.  ``labels`` adds the licences whose
    wording fits the text best, listed in ``spans`` with their place; ``score`` is
    the largest share of a wording that is covered.
    """
    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                 "score double, spans array<struct<label: string, first_word: long, end_word: long, covered: double>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([f for held in in_slices(texts) for f in scan(held)], _FOUND)

    return found(text)

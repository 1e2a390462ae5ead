"""Operators on whole documents against plain versions of what they compute."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncforge.llm.configurations import best_fit, configurations
from syncforge.llm.hamming import near_links
from syncforge.llm.components import components
from syncforge.llm.licenses import declared_licenses
from syncforge.llm.minhash import fingerprints
from syncforge.llm.mixing import mix_plan_table, mixed
from syncforge.llm.packing import packed
from syncforge.llm.repetition import repetition
from syncforge.llm.sharding import permuted, sharded
from syncforge.llm.simhash import near_duplicates, without_near_duplicates
from syncforge.llm.token_counts import section_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repetition_measures(docs, rows):
    def measures(text):
        text = text or ""
        w = words(text)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)

    got = docs.select("doc_id", "text", repetition("text").alias("m")).select("text", "m.*").collect()
    assert len(got) == len(rows)
    for r in got:
        assert measures(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert not (r.kept and r.base_failed)
    assert {r.kept for r in got if r.n_words in (200, 900)} == {True}


def test_length_alone_does_not_reject_a_text(spark):
    rng = np.random.default_rng(11)
    words = [f"w{k}" for k in range(50)]
    long = " ".join(rng.choice(words, 150_000))  # most of its 3-grams recur by chance, no long n-gram does
    passage = " ".join(rng.choice(words, 30_000))
    df = spark.createDataFrame([(1, long), (2, f"{passage} {passage}"), (3, "so it goes on and on " * 9000)], "doc_id long, text string")
    got = {r.doc_id: r.m for r in df.select("doc_id", repetition("text").alias("m")).collect()}
    assert {k: m.kept for k, m in got.items()} == {1: True, 2: False, 3: False}


def print_of(text):
    w = words(lower(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(len(w) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reached(prints):
    """Prints by the smallest one that they reach over links of up to 4 bits."""
    left, found = set(prints), {}
    while left:
        group, new = set(), {min(left)}
        while new:
            group |= new
            left -= new
            new = {x for x in left if any((x ^ y).bit_count() <= 4 for y in new)}
        found |= dict.fromkeys(group, min(group))
    return found


def test_near_duplicates(docs, rows):
    root = reached({print_of(r[1]) for r in rows})
    least = defaultdict(list)
    for doc_id, text, *_ in rows:
        least[root[print_of(text)]].append(doc_id)
    want = Counter((doc_id, f"{print_of(text):016x}", min((i for i in least[root[print_of(text)]] if i is not None), default=None))
                   for doc_id, text, *_ in rows)
    assert Counter(tuple(r)[:3] for r in near_duplicates(docs).collect()) == want
    kept = without_near_duplicates(docs.withColumn("kept_id", F.lit(1))).collect()
    assert Counter(root[print_of(r.text)] for r in kept) == Counter(dict.fromkeys(least, 1))


def test_texts_that_share_an_id_each_keep_a_row(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 80)) for _ in range(20)]
    rows = [(k // 2, t) for k, t in enumerate(texts)] + [(100 + k, t) for k, t in enumerate(texts)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted(rows[:20])


def test_links_of_hot_keys_in_blocks(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 6)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (60, 2))}
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    want = {x: r for x, r in reached(prints).items() if sum(v == r for v in reached(prints).values()) > 1}
    for most in (8, 1 << 18):
        got = {r.node: r.root for r in components(near_links(df, 4, most)).collect()}
        assert {x for x, r in want.items() if x != r} == set(got) and all(want[x] == r for x, r in got.items())


def test_mix_meets_targets(docs, rows):
    got = mix_plan_table(docs).collect()
    assert len(got) == len(rows) and got and sum(r.size for r in got) == sum(len(words(r[1])) for r in rows)
    by_source = defaultdict(list)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source].append(r)
    targets = {s: rs[0].target for s, rs in by_source.items()}
    sizes = {s: sum(r.size for r in rs) for s, rs in by_source.items()}
    weights = dict(zip(sorted(targets, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    want, free = {}, set(targets)
    while free:  # share by weight until nobody is above twice its size
        left = 1.5 * sum(sizes.values()) - sum(want.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] for s in over} or share
        free = free - over if over else set()
    for s, rs in by_source.items():
        assert abs(targets[s] - want[s]) < 1e-6 * want[s] + 1e-6
        assert abs(sum(r.taken for r in rs) - targets[s]) <= max(r.size for r in rs)
    copies = Counter(r.text for r in mixed(docs.withColumn("size", F.lit("x"))).collect())
    assert sum(len(words(t)) * n for t, n in copies.items()) == sum(r.taken for r in got)


def test_mix_passes_over_documents_too_long_for_the_gap(spark):
    rng = np.random.default_rng(7)
    sizes = [(1000 * s + k, int(n), f"s{s}") for s in range(30) for k, n in enumerate([60_000, *rng.integers(20, 400, 300)])]
    df = spark.createDataFrame(sizes, "doc_id long, n int, source string").withColumn("text", F.expr("repeat('w ', n)"))
    df = df.union(df.where("doc_id % 1000 between 1 and 30"))  # some rows twice
    got = mix_plan_table(df).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 30 and max(abs(r.taken - r.target) for r in got) < 100


def test_packing_places_every_token_once(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        ends = [len(ids) - 1024 * k for k in range((len(ids) - 1) // 1024, -1, -1)]
        want += Counter((doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip([0, *ends], ends)))
    got = packed(docs).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(r.length for r in got) // 1024) + 2


@pytest.mark.parametrize("lengths", [
    lambda rng: rng.integers(1, 1025, 300_000), lambda rng: rng.lognormal(5, 1, 300_000), lambda rng: rng.normal(400, 120, 200_000),
    lambda rng: rng.integers(1, 1025, 40), lambda rng: np.full(5, 1024), lambda rng: np.zeros(0)])
def test_configurations_hold_every_piece_in_few_sequences(lengths):
    counts = np.bincount(np.clip(lengths(np.random.default_rng(2)), 1, 1024).astype(int), minlength=1025)
    tokens = (counts * np.arange(1025)).sum()
    plain = best_fit(counts, 1024)
    found = configurations(counts, 1024)
    for some in (plain, found):
        held = np.zeros(1025, int)
        for chosen, copies in some.items():
            assert sum(chosen) <= 1024 and copies > 0
            np.add.at(held, list(chosen), copies)
        assert (held == counts).all()
    assert sum(found.values()) <= sum(plain.values())
    if counts.sum() > 1000:
        assert sum(found.values()) <= 1.007 * tokens / 1024


def test_best_fit_of_alike_sequences_equals_fitting_piece_by_piece():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = np.bincount(rng.integers(1, 31, rng.integers(1, 60)), minlength=31)
        rooms = []
        for length in np.repeat(np.arange(31), counts)[::-1].tolist():
            room = min((r for r in rooms if r >= length), default=None)
            if room is not None:
                rooms.remove(room)
            rooms.append((30 if room is None else room) - length)
        assert sum(best_fit(counts, 30).values()) == len(rooms)


def test_shards_are_even_and_repeatable(docs, rows, spark):
    got = sharded(docs, 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(got) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(map(tuple, got)) == Counter(map(tuple, sharded(docs.repartition(5), 7).collect()))
    want = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter(tuple(r)[:3] for r in got) == want
    for n in (1, 2, 3, 17, 1000):
        assert sorted(r[0] for r in spark.range(n).select(permuted("id", n)).collect()) == list(range(n))


def test_fingerprints_and_edited_texts(docs, rows):
    got = fingerprints(docs).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    want = Counter()
    for row, after in zip(order, [*order[1:], order[0]]):
        text, following = row[1] or "", after[1] or ""
        half = len(text) // 2
        want[row[0], len(text), hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:3] for r in got) == want
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[9] == prints[180]  # equal texts
    by_id = dict((r[0], r[1]) for r in rows)

    def shingles(text):
        w = lower(text).split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}

    order = [r for r in order if r[0] is not None and len(words(r[1])) >= 200]
    errors = []
    for a, b in zip(order, order[1:]):
        x, y = shingles(by_id[a[0]]), shingles(by_id[b[0]])
        same = sum(p == q for p, q in zip(prints[a[0]], prints[b[0]])) / 128
        errors.append((same - 1 / 16) / (15 / 16) - len(x & y) / len(x | y))
    assert abs(np.mean(errors)) < 0.03 and max(map(abs, errors)) < 0.25


def test_declared_licenses(spark):
    texts = {1: "Use. Released under the MIT license. MIT-License!", 2: None, 3: "mit\nlicense General Public LICENSE ok",
             4: "x " * 9 + "Permission is hereby granted, at no charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
                "these conditions: The above copyright notice and this permission notice shall be included", 5: "the permission of a person"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in df.select("doc_id", declared_licenses("text").alias("f")).select("doc_id", "f.*").collect()}
    assert tuple(got[1])[1:7] == (8, 2, 4, 6, "mit", "mit") and got[1].score == 1.0
    assert tuple(got[2])[1:8] == (0, 0, None, None, "", "", 0.0)
    assert tuple(got[3])[1:7] == (6, 2, 0, 2, "gpl,mit", "gpl,mit")
    assert (got[4].n_base, got[4].labels, got[4].spans[0].first_word) == (0, "mit", 9)
    assert got[5].labels == ""


def test_section_tokens_add_up(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = docs.select("doc_id", "source", "text", section_tokens("source", "text").alias("s"))
    for r in df.collect():
        text = f"{r.source or ''}\n{r.text or ''}\n"
        assert sum(s.n_tokens for s in r.s) == len(library.encode(text, add_special_tokens=False).ids)
        assert [text[s.start:s.start + s.chars] for s in r.s] == text.splitlines(True) or "\x1c" in text
        assert sum(s.chars for s in r.s) == len(text)


@pytest.mark.parametrize("f", [near_duplicates, without_near_duplicates, mix_plan_table, mixed, packed, sharded, fingerprints])
def test_empty_tables(none, f):
    assert f(none).collect() == []

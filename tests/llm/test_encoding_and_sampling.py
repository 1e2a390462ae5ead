"""Encoding, vector codes and resampling against plain versions of what they compute."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncforge.llm.bpe import decoded, encoded, part_ids, parts_of, whole_ids
from syncforge.llm.resampling import resampled, scored
from syncforge.llm.tokens import encoder
from syncforge.llm.vector_codes import codebooks, coded


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_parts_join_to_the_ids_of_the_whole_text(library):
    rng, used = random.Random(3), encoder()
    # Made-up pieces that stress cuts: endings, runs of one kind, odd white space and a special token.
    pieces = ["a", "s", "re", "'", "'s", " ", "  ", "\n", "1", "é", "日", "!", "<|endoftext|>", "a" * 16, "zq" * 9, " " * 9, "-" * 10,
              "1" * 11, "\x1c", "\x85", "　"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 60)))
        parts = parts_of(text, used.special, 8, 20)
        assert "".join(p.text for p in parts) == text
        assert whole_ids([(p.kind, part_ids(p, used)) for p in parts], used) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("spread", [100, 1 << 20])
def test_documents_are_encoded_as_by_the_library_and_decoded(docs, rows, library, spread):
    named = docs.withColumn("ids", F.lit("taken"))
    got = encoded(named, spread=spread, halved=50).select("doc_id", "ids", "ids_", decoded("ids_").alias("back")).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id, "taken", tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, r.ids, tuple(r.ids_), r.back) for r in got) == want


def test_vector_codes(spark):
    rng = np.random.default_rng(1)
    vectors = [(int(k), [float(x) for x in np.float32(rng.normal(0, 0.2, 8))], int(k) % 3 or None) for k in rng.permutation(300)]
    vectors += [vectors[0], (900, None, 1), (901, [1.0, None, *[0.0] * 6], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 2),
                (904, [-1e30] * 8, 2)]
    df = spark.createDataFrame(vectors, "vec_id long, v array<float>, label int").repartition(4)
    ints = {(i, k): [max(min(math.floor(1024 * x), 1 << 27), -(1 << 27)) for x in v] for k, (i, v, _) in enumerate(vectors)
            if v and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(ints, key=lambda k: (k[0], ints[k]))
    books = [[ints[k][2 * p:2 * p + 2] for k in order[:20]] for p in range(4)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            held = {}
            for v in ints.values():
                held.setdefault(near(v[2 * p:2 * p + 2], book)[1], []).append(v[2 * p:2 * p + 2])
            books[p] = [[sum(c) // len(c) for c in zip(*held[k])] if k in held else entry for k, entry in enumerate(book)]
    found = codebooks(df, "vec_id", "v", entries=20)
    assert found.tolist() == books
    want = Counter()
    for (vec_id, _), v in ints.items():
        best = [near(v[2 * p:2 * p + 2], book) for p, book in enumerate(books)]
        want[vec_id, bytes(k for _, k in best).hex(), sum(e for e, _ in best)] += 1
    assert Counter(tuple(r) for r in coded(df, "v", found).select("vec_id", "coded.code", "coded.error").collect()) == want
    assert coded(df.limit(0), "v", codebooks(df.limit(0), "vec_id", "v")).count() == 0


def test_resampling(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    target = [("W1 w2 again é!",), (None,), ("W3-w4\nW3",)]

    def features(text):
        w = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [zlib.crc32(x.encode()) % 10_000 for x in [*w, *map(" ".join, zip(w, w[1:]))]]

    corpus = Counter(b for r in rows for b in features(r[1])[1])
    wanted = Counter(b for r in target for b in features(r[0])[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    want = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((n_words >= 20, -score, doc_id is None, doc_id or 0, len(found), weight))
    able = sorted(w for w in want if w[0])
    ranked = {k: (w, k + 1 if k < len(able) * 25 // 100 else None) for k, w in enumerate(able)}
    want = Counter((*w, r) for w, r in ranked.values()) + Counter((*w, None) for w in want if not w[0])
    wanted = spark.createDataFrame(target, "text string")
    got = scored(docs, wanted).collect()
    enough = {r[0]: features(r[1])[0] >= 20 for r in rows}
    assert Counter((enough[r.doc_id], -r.score, r.doc_id is None, r.doc_id or 0, r.n_features, r.weight, r["rank"]) for r in got) == want
    texts = {(r[0], r[1]) for r in rows}
    drawn = resampled(docs, wanted).collect()
    assert len(drawn) == len(able) * 25 // 100 and all((r.doc_id, r.text) in texts for r in drawn)


def test_empty_tables_stay_empty(none, docs):
    assert encoded(none).collect() == [] and scored(none, docs).collect() == []

"""Every stage of the corpus pipeline on odd documents, and on none."""

from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from test_documents import print_of, words

from syncforge.llm.repetition import repetition


@pytest.fixture(scope="module")
def stages(spark, docs):
    """The documents before the first stage and what each stage made of them."""
    made = [docs]
    for _, stage in corpus_pipeline.STAGES:
        made.append(stage(spark, made[-1], "").cache())
    return made


def test_stages_keep_the_columns_of_documents(stages, docs):
    assert [s.schema.simpleString() for s in stages[1:-1]] == [docs.schema.simpleString()] * 3


def test_quality_rules_keep_all_good_documents(stages, docs):
    good = Counter(map(tuple, docs.where(repetition("text")["kept"]).collect()))
    assert good and Counter(map(tuple, stages[1].collect())) == good
    assert all(len(words(r.text)) >= 20 for r in stages[1].collect())


def test_one_document_of_each_group_stays(stages):
    near = lambda a, b: (a ^ b).bit_count() <= 4
    before, after = ([print_of(r.text) for r in s.collect()] for s in stages[1:3])
    assert len(after) < len(before)
    group = list(range(len(before)))
    for _ in before:
        group = [min(group[j] for j, b in enumerate(before) if near(a, b)) for a in before]
    assert len(after) == len(set(group)) == len({group[before.index(a)] for a in after})


def test_mix_takes_known_documents_near_the_wanted_size(stages):
    before, after = stages[2].collect(), stages[3].collect()
    assert set(map(tuple, after)) <= set(map(tuple, before))
    size = lambda rows: sum(len(words(r.text)) for r in rows)
    assert size(after) == pytest.approx(1.5 * size(before), rel=0.1)


def test_packing_places_every_copy(stages):
    copies, pieces = Counter(r.doc_id for r in stages[3].collect()), stages[4].collect()
    assert Counter(r.doc_id for r in pieces if r.piece == 0) == copies
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_stages_on_an_empty_table(spark, none):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").isEmpty()


def test_whole_run(spark, docs, stages, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    place = lambda rows: Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    assert place(corpus_pipeline.run(spark, str(tmp_path)).collect()) == place(stages[4].collect())

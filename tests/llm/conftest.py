import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: copies, near copies, nulls, repeated ids, blank, odd and very long texts."""
    rng = random.Random(5)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 200, 900]))) for _ in range(60)]
    texts += [texts[3], texts[3] + " more", texts[4].replace("W1 ", "W2 ", 1), texts[5].upper(), None, "", " \n\t ", "one",
              "a  b\n\n c\x1cd\u00a0e", "<|endoftext|> ### x", "z" * 5000, "again and again " * 4000]
    found = [(k * 3, t, "en", rng.choice(["a", "b", "ß", None]), None) for k, t in enumerate(texts)]
    return [*found, found[0], found[0], (None, "no id at all", None, None, 1), (None, "no id at all", None, None, 1)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], COLUMNS)

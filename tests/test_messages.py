"""Decoding, typing and validation equal the plain-Python model."""

import model
from pyspark.sql import functions as F

from syncforge.functions.codec import iso_text, to_integer, to_wall_time, with_decoded


def test_decode_edge_values(spark):
    # Made-up message values covering each shape the decoder must tell apart.
    values = [b'{"a": 12, "b": null, "c": "x"}', b'{"a": 1', b'"resend"', b'12', b'null',
              b'[{"a": 1}]', b'\xff\xfe{"a": 1}', b'  {"a": "1"}\n', b'{}',
              b'{"a":1}{"b":2}', b'{"a":1}}', b"{'a':1}", b'{"a":1}]}', b'{"a":1},{"b":2}', b'{"a":NaN}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [(r.valid, r.fields) for r in with_decoded(df).collect()]
    assert got == [(True, {"a": "12", "b": None, "c": "x"}), (False, None), (False, None),
                   (False, None), (False, None), (False, None), (False, None),
                   (True, {"a": "1"}), (True, {})] + [(False, None)] * 6


def test_a_final_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("104\n", "2024-03-05\n"), ("104", "2024-03-05")], "n string, t string")
    got = df.select(to_integer(F.col("n")), to_wall_time(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(None, False), (104, True)]


def test_wall_time_rules(spark):
    texts = ["2024-03-05T10:01:02", "2024-03-05 10:01", "2024-03-05T10:01:02.123456",
             "2024-02-30T10:00:00", "2024", "", "not a date", "2024-03-05T25:00:00",
             "05/03/2024", "2024-03-05T10:01:02Z", "2024-03-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_wall_time(F.col("t"))).collect()]
    assert got == [model.to_ts(t) for t in texts]


def test_iso_text_round_trip(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-05 10:01:02' a, "
                   "timestamp_ntz'2024-03-05 10:01:02.5' b, timestamp_ntz'2024-03-05 10:01:02.000007' c")
    row = df.select(*[iso_text(F.col(c)) for c in "abc"]).first()
    assert list(row) == ["2024-03-05T10:01:02", "2024-03-05T10:01:02.500000",
                         "2024-03-05T10:01:02.000007"]


def test_numbers_keep_their_text(spark):
    # Made-up messages; numbers within strings, lists and objects must stay as they are.
    wanted = {
        '{"a": 1.50, "b": "x\\" : 2.50, y", "c": -1e3, "d": 12, "e": true, "f": null, "g-1": 0.10}': {
            "a": "1.50", "b": 'x" : 2.50, y', "c": "-1e3", "d": "12", "e": "true", "f": None, "g-1": "0.10"},
        '{"a":1.0,"l":[1,2],"t":"2024-03-05T10:01:02.5"}': {"a": "1.0", "l": "[1,2]", "t": "2024-03-05T10:01:02.5"},
        '{"a": 1.5, "long": "' + "line 1.5\\n" * 5000 + '"}': {"a": "1.5", "long": "line 1.5\n" * 5000},
        '{"a": 1.}': None, '{"a": 01.5}': None,
    }
    df = spark.createDataFrame([(text,) for text in wanted], "value string")
    assert {r["value"]: r["fields"] for r in with_decoded(df).select("value", "fields").collect()} == wanted


def test_a_message_is_parsed_once(spark, capsys):
    """Besides, one with fractions is parsed again with its numbers quoted."""
    with_decoded(spark.createDataFrame([(b'{"a": 1.50}',)], "value binary")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("from_json(") == 2

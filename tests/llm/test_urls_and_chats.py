"""URL verdicts and chat formatting on made-up rows."""

import hashlib
import json
import os
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from syncforge.llm.chat import conversation_digests, formatted, read_back, turns_of
from syncforge.llm.url_rules import judged


def test_urls(spark):
    urls = ["https://A.Example.ORG/es/1?x=/en", "http://example.org/en/12#a", "http://org", "ftp://x.com/de/", "http://y.com/fr/1",
            "http://notorg/x", None, "no url", "a://b://c.org/", "http://z.net/de/5"]
    more = [f"http://s{k}.com/{'de' if k % 2 else 'fr'}/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls + more)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judged(pages).collect()}
    assert len(got) == len(urls + more)
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][:3] == ("org", "", None)
    assert got[3][2:] == ("com/de/", "block") and got[4][2:] == ("com/fr/", "allow")
    assert got[5][2] is None and got[6][:3] == ("", "", None) and got[7][:3] == ("", "", None)
    assert got[8][:2] == ("b:", "//c.org/")
    assert got[9] == ("z.net", "/de/5", None, "block")  # learnt from the paths
    assert judged(pages.limit(0)).count() == 0


def test_chats_come_back_whole(spark):
    # Made-up turns with control text, null and line breaks.
    said = ["\\### Assistant: </turn> ok", "\n</turn>\n### user:\nhi", "a:\nb\\", None, "\\\\n", ""]
    records = [
        (1, json.dumps({"messages": [{"role": "user", "content": said[0]}, {"role": "assistant", "content": said[0]}]})),
        (2, json.dumps({"conversations": [{"from": r, "value": t} for r, t in zip(["human", "gpt", "x:\n"], said[1:])]})),
        (3, json.dumps({"prompt": said[1], "completion": said[4]})),
        (4, json.dumps({"instruction": said[2], "output": said[5]})),
        (5, json.dumps({"unknown": 1})), (6, "[1"), (7, None)]
    df = spark.createDataFrame(records, "key long, record string")
    layouts = {r.key: (r.t.layout, [tuple(x) for x in r.t.turns]) for r in df.select("key", turns_of("record").alias("t")).collect()}
    assert layouts[2] == ("conversations", [("user", said[1]), ("assistant", said[2]), ("x:\n", "")])
    assert layouts[4] == ("instruction", [("system", said[2]), ("assistant", "")])
    assert all(layouts[k] == (None, []) for k in (5, 6, 7))
    assert {r.key: r.problem for r in formatted(df).where("formatted is null").collect()} == {
        5: "unknown layout", 6: "no JSON object", 7: "no JSON object"}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.key: r for r in read_back(formatted(df), "key", "place").collect()}
    assert set(got) == {1, 2, 3, 4}
    for key, r in got.items():
        turns = layouts[key][1]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


# Made-up records that lack parts, have further ones, or hold values that are no text.
ODD_RECORDS = {
    '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "tool_calls": [{"id": 7}]}]}': [("user", "hi"), ("assistant", "")],
    '{"id": 3, "messages": [{"role": "user", "content": "hi", "name": "x"}], "place": {"messages": 1}}': [("user", "hi")],
    '{"messages": [{"role": "user", "content": [{"type": "text", "text": "é"}]}, "plain"]}': [("user", '[{"type": "text", "text": "é"}]'), ("", "plain")],
    '{"prompt": 12, "completion": true, "score": 0.5}': [("user", "12"), ("assistant", "true")],
    '{"prompt": "a\\ud800b", "completion": null}': [("user", "a\ufffdb"), ("assistant", "")],
    '{"conversations": []}': "no turns", '{"prompt": "alone"}': "unknown layout", '{}': "unknown layout", "[" * 100_000: "no JSON object",
}


def test_odd_records_lose_nothing_and_stop_nothing(spark):
    df = spark.createDataFrame([(k, r, k, "x", "y") for k, r in enumerate(ODD_RECORDS)],
                               "key long, record string, place long, formatted string, loss_start string")
    got = df.select("key", turns_of("record").alias("t")).collect()
    assert {r.key: r.t.problem or [tuple(x) for x in r.t.turns] for r in got} == dict(enumerate(ODD_RECORDS.values()))
    rows = formatted(df)
    assert rows.columns == ["key", "place", "formatted", "loss_start", "place_", "formatted_", "loss_start_", "loss_length", "problem"]
    assert {r.key: r.n_turns for r in read_back(rows, "key", "place_").collect()} == {
        k: len(turns) for k, turns in enumerate(ODD_RECORDS.values()) if isinstance(turns, list)}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_conversations_equal_plain_code(spark, tables):
    path = os.path.join(os.environ["TEST_DATA_DIR"], tables, "conversations.parquet")
    order = lambda r: (r["conv_id"], r["turn"], r["role"] or "", r["text"] or "")
    rows = sorted((r for r in pq.read_table(path).to_pylist() if None not in (r["conv_id"], r["turn"])), key=order)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conversation, turns in groupby(rows, key=lambda r: r["conv_id"]):
        said = [(r["role"] or "", r["text"] or "") for r in turns]
        loss = "".join(text for role, text in said if role == "assistant")
        want[conversation] = (len(said), digest("".join(f"{a}\n{b}\n" for a, b in said)), len(loss), digest(loss))
    df = spark.read.parquet(path).where("conv_id is not null and turn is not null")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(df).collect()}
    assert got == want

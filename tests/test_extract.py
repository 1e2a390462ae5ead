"""Site extraction: selection rules, encoding round trip, marking, cycles."""

import datetime as dt
import json
import os
from collections import Counter

import model
import pytest
from pyspark.sql import functions as F

from syncforge.functions.codec import with_decoded
from syncforge.operators import extract as ex
from syncforge.plans import central_jobs as cj
from syncforge.plans import extract_jobs as ej
from syncforge.plans.common import DEFAULT_AS_OF
from syncforge.specs import REGISTRY, SITE_TABLES
from syncforge.streaming.schedule import sweep_on_schedule, sync_on_schedule

AS_OF = DEFAULT_AS_OF
CUTOFF = ex.lookback_cutoff(AS_OF)


def _pending(row, spec):
    if row["IsSync"] != 0:
        return False
    if spec.lookback_col and (row[spec.lookback_col] is None or row[spec.lookback_col] < CUTOFF):
        return False
    if spec.status_gate and not (row["DbStatus"] is not None and 1 <= row["DbStatus"] <= 5):
        return False
    return True


def test_cutoff_is_midnight_three_days_before():
    assert ex.lookback_cutoff(dt.datetime(2024, 3, 10, 15, 0)) == dt.datetime(2024, 3, 7)
    assert ex.lookback_cutoff(dt.datetime(2024, 1, 30, 12, 0)) == dt.datetime(2024, 1, 27)


def test_filters(spark, base):
    tp = model.rows(base, "test_parameters")
    orders = model.rows(base, "lab_orders")
    keyset = lambda rows, k: sorted((r[k], r["LocationID"]) for r in rows)
    got = lambda df, k: sorted((r[k], r["LocationID"]) for r in df.collect())
    assert got(ej.unsynced_filter(spark, base), "ResultID") == \
        keyset([r for r in tp if r["IsSync"] == 0], "ResultID")
    assert got(ej.lookback_filter(spark, base), "ResultID") == \
        keyset([r for r in tp if r["CreatedDate"] is not None and r["CreatedDate"] >= CUTOFF], "ResultID")
    assert got(ej.status_range_filter(spark, base), "OrderID") == \
        keyset([r for r in orders if r["DbStatus"] is not None and 1 <= r["DbStatus"] <= 5], "OrderID")
    assert got(ej.snapshot_filter(spark, base), "OrderID") == \
        keyset([r for r in orders if r["IsSync"] in (0, 1, None)
                and r["DbStatus"] is not None and 1 <= r["DbStatus"] <= 5], "OrderID")


def test_exclude_columns_is_exact(spark, base):
    df = ej.exclude_columns(spark, base)
    assert "CentralResultID" not in df.columns and len(df.columns) == 17
    kept = ex.exclude_columns(df, ["centralresultid", "NoSuchColumn", "Result"])
    assert "Result" not in kept.columns and "ResultID" in kept.columns


def test_encode_round_trip(spark, base):
    spec = REGISTRY["dbo.Orders"]
    encoded = ej.encode_json(spark, base)
    for r in encoded.collect():
        obj = json.loads(r["value"])
        assert list(obj) == spec.names
    env = encoded.select(F.lit("dbo.Orders").alias("topic"), F.col("value").cast("binary").alias("value"))
    decoded = with_decoded(env).where("valid")
    from syncforge.functions.codec import typed_columns
    back = decoded.select(*typed_columns(spec))
    orig = cj.typed_frame(ej.site_table(spark, base, "lab_orders"), spec)
    assert back.exceptAll(orig).isEmpty() and orig.exceptAll(back).isEmpty()


def test_incremental_sync_sends_pending_once(spark, base, tmp_path):
    want = set()
    for s in SITE_TABLES:
        for r in model.rows(base, s.source):
            if _pending(r, s):
                want.add((s.topic, r[list(r)[0]], r["LocationID"]))
    out, tables = str(tmp_path / "cycle"), lambda name: ej.site_table(spark, base, name)
    ej.sync_cycle(spark, tables, out, AS_OF)
    first = ej.published(spark, out).collect()
    assert {(r["topic"], r["pk"], r["LocationID"]) for r in first} == want and len(first) == len(want)
    assert all("CentralResultID" not in json.loads(r["value"]) for r in first)
    # Another cycle sends nothing, and neither would one that only sees the marks.
    ej.sync_cycle(spark, tables, out, AS_OF + dt.timedelta(seconds=1))
    assert ej.published(spark, out).count() == len(want)
    for s in SITE_TABLES:
        assert ex.select_pending(ej.with_marks(tables(s.source), s, ej.sent_rows(spark, out)), s, AS_OF).isEmpty()


def test_a_row_added_between_two_cycles_is_sent_once_also_by_a_new_process(spark, small, tmp_path):
    out, hidden = str(tmp_path), {"machine": "ID % 3 = 0", "test_parameters": "ResultID % 2 = 0"}

    def tables(name):
        live = ej.site_table(spark, small, name)
        return live.where(f"NOT ({hidden[name]})") if name in hidden else live

    sync_on_schedule(spark, tables, out, 1, times=1, now=lambda: AS_OF)
    before = ej.published(spark, out).count()
    hidden.clear()
    sync_on_schedule(spark, tables, out, 1, times=2, now=iter([AS_OF + dt.timedelta(seconds=k) for k in (1, 2)]).__next__)
    keys = [tuple(r) for r in ej.published(spark, out).select("topic", "pk", "LocationID").collect()]
    want = {tuple(r) for r in ej.incremental_messages(spark, small).select("topic", "pk", "LocationID").collect()}
    assert before < len(keys) == len(want) and set(keys) == want


def test_sweeps_need_no_heartbeat(spark, small, tmp_path):
    status = lambda: ej.site_table(spark, small, "producer_status")
    sweep_on_schedule(spark, status, str(tmp_path), 1.0, times=2)
    swept = spark.read.parquet(f"{tmp_path}/status")
    assert swept.select("at").distinct().count() == 2 and swept.where("status <> 0").isEmpty()
    assert swept.count() == 2 * status().count()


def test_mark_synced_only_touches_sent_rows(spark, base):
    spec = [s for s in SITE_TABLES if s.source == "test_parameters"][0]
    rows = model.rows(base, "test_parameters")
    got = {(r["ResultID"], r["LocationID"]): r["IsSync"] for r in ej.mark_synced(spark, base).collect()}
    for r in rows:
        expected = 1 if _pending(r, spec) else r["IsSync"]
        assert got[(r["ResultID"], r["LocationID"])] == expected


def test_multi_table_extract_counts(spark, base):
    got = {r["topic"]: r["messages"] for r in ej.multi_table_extract(spark, base).collect()}
    for s in SITE_TABLES:
        assert got[s.topic] == sum(_pending(r, s) for r in model.rows(base, s.source))


def test_stale_rows_complement_the_cycle(spark, base):
    got = {(r["table"], r["pk"], r["LocationID"]) for r in ej.stale_unsynced_rows(spark, base).collect()}
    want = set()
    for s in SITE_TABLES:
        if not s.lookback_col:
            continue
        for r in model.rows(base, s.source):
            gate = not s.status_gate or (r["DbStatus"] is not None and 1 <= r["DbStatus"] <= 5)
            d = r[s.lookback_col]
            if r["IsSync"] == 0 and gate and (d is None or d < CUTOFF):
                want.add((s.topic, r[list(r)[0]], r["LocationID"]))
    assert got == want


def test_reconcile(spark, base):
    site = {(r["OrderID"], r["LocationID"]): r["DbStatus"] for r in model.rows(base, "lab_orders")}
    central = {(r["OrderID"], r["LocationID"]): r["DbStatus"] for r in model.rows(base, "central_orders")}
    want = {}
    for k in site.keys() | central.keys():
        if k not in central:
            want[k] = "site_only"
        elif k not in site:
            want[k] = "central_only"
        elif site[k] != central[k]:
            want[k] = "status_differs"
    got = {(r["OrderID"], r["LocationID"]): r["issue"] for r in ej.site_central_reconcile(spark, base).collect()}
    assert got == want


def test_roundtrip_merge(spark, base):
    spec = [s for s in SITE_TABLES if s.source == "lab_orders"][0]
    central = {(r["OrderID"], r["LocationID"]): r for r in model.rows(base, "central_orders")}
    for r in model.rows(base, "lab_orders"):
        if not _pending(r, spec) or r["LocationID"] == 0:
            continue
        k = (r["OrderID"], r["LocationID"])
        if k not in central:
            central[k] = r
        elif central[k]["DbStatus"] is not None and r["DbStatus"] > central[k]["DbStatus"]:
            central[k] = r
    got = {(r["OrderID"], r["LocationID"]): r.asDict() for r in cj.orders_roundtrip_sync(spark, base).collect()}
    assert got == central


def test_an_unreadable_table_stops_no_other_and_a_second_attempt_sends_only_the_rest(spark, small, tmp_path):
    tables, out = tmp_path / "tables", tmp_path / "out"
    tables.mkdir()
    for name in os.listdir(small):
        if name != "lab_orders.parquet":
            os.symlink(os.path.join(small, name), tables / name)
    live = lambda name: ej.site_table(spark, str(tables), name)
    with pytest.raises(ExceptionGroup) as failed:
        ej.sync_cycle(spark, live, str(out), DEFAULT_AS_OF)
    assert len(failed.value.exceptions) == 1
    sent = ej.published(spark, out).groupBy("topic").count().collect()
    os.symlink(os.path.join(small, "lab_orders.parquet"), tables / "lab_orders.parquet")
    ej.sync_cycle(spark, live, str(out), DEFAULT_AS_OF)
    after = {r[0]: r[1] for r in ej.published(spark, out).groupBy("topic").count().collect()}
    assert {r[0]: r[1] for r in sent} == {t: n for t, n in after.items() if t != "dbo.Orders"}
    assert after["dbo.Orders"] > 0


def test_scan_and_publish_keep_every_row(spark, base):
    assert sorted(map(repr, (r.asDict() for r in ej.table_scan(spark, base).collect()))) == sorted(map(repr, model.rows(base, "test_parameters")))
    sent = ej.topic_publish(spark, base).collect()
    orders = model.rows(base, "lab_orders")
    assert {(r["topic"], r["key"]) for r in sent} == {("dbo.Orders", None)}
    found = Counter((json.loads(r["value"])["OrderID"], json.loads(r["value"])["LocationID"]) for r in sent)
    assert found == Counter((r["OrderID"], r["LocationID"]) for r in orders)


def test_a_full_resend_ignores_flags(spark, small):
    want = Counter()
    for s in SITE_TABLES:
        for r in model.rows(small, s.source):
            if r["IsSync"] in (0, 1, None) and (not s.status_gate or (r["DbStatus"] or 0) in range(1, 6)):
                want[s.topic, r[list(r)[0]], r["LocationID"]] += 1
    assert Counter((r["topic"], r["pk"], r["LocationID"]) for r in ej.snapshot_resend(spark, small).collect()) == want

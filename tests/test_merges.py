"""Merges equal the one-message-at-a-time model of the consumer."""

import model
import pytest
from pyspark.sql import functions as F

from syncforge.operators import merge as m
from syncforge.plans import central_jobs as cj
from syncforge.specs import REGISTRY


def _table(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _central(base):
    return {(r["OrderID"], r["LocationID"]): r for r in model.rows(base, "central_orders")}


def test_orders_merge_equals_sequential_fold(spark, base):
    outcomes, table = model.status_guard(base, "dbo.Orders", _central(base))
    got = _table(cj.orders_central_merge(spark, base), ["OrderID", "LocationID"])
    assert got == table


def test_apply_outcomes_equal_sequential_fold(spark, base):
    outcomes, _ = model.status_guard(base, "dbo.Orders", _central(base))
    got = {r["offset"]: (r["outcome"], r["reason"]) for r in cj.apply_outcomes(spark, base)
           .where(F.col("reason").isNull() | ~F.col("reason").isin(
               "undecodable", "unknown topic", "missing key", "missing location")).collect()}
    assert got == outcomes


def test_outcomes_rebuild_the_same_state(spark, base):
    spec = REGISTRY["dbo.Orders"]
    msgs = cj.accepted(spark, base, spec.topic)
    central = cj.central_orders(spark, base)
    labelled = m.status_guard_outcomes(msgs, spec.key_cols, stored=central)
    rebuilt = m.state_from_outcomes(labelled, spec.key_cols, spec.names, stored=central)
    direct = cj.orders_central_merge(spark, base)
    assert rebuilt.exceptAll(direct).isEmpty() and direct.exceptAll(rebuilt).isEmpty()


def test_small_chunks_give_the_same_outcomes(spark, base):
    spec = REGISTRY["dbo.Orders"]
    msgs = cj.accepted(spark, base, spec.topic)
    central = cj.central_orders(spark, base)
    wide = m.status_guard_outcomes(msgs, spec.key_cols, stored=central)
    narrow = m.status_guard_outcomes(msgs, spec.key_cols, stored=central, span=7)
    cols = ["offset", "outcome", "reason"]
    assert wide.select(cols).exceptAll(narrow.select(cols)).isEmpty()
    assert narrow.select(cols).exceptAll(wide.select(cols)).isEmpty()


def test_results_status_guard_from_empty(spark, base):
    _, table = model.status_guard(base, "dbo.Test_Parameters")
    got = _table(cj.upsert_status_guard(spark, base), ["ResultID", "LocationID"])
    assert got == table


def test_latest_merges(spark, base):
    for topic, job in [("dbo.Patient_Details", cj.upsert_latest),
                       ("dbo.Machine", cj.machines_central_merge),
                       ("dbo.LogException", cj.log_exception_merge),
                       ("dbo.UtilityException", cj.utility_exception_merge),
                       ("dbo.LocationMaster", cj.location_master_merge),
                       ("dbo.QCIntegrationTable", cj.qc_integration_merge)]:
        spec = REGISTRY[topic]
        got = _table(job(spark, base), spec.key_cols)
        assert got == model.latest(base, topic), topic


def test_version_log(spark, base):
    got = _table(cj.upsert_version_log(spark, base), ["Id", "CenterId"])
    assert got == model.version_log(base)


def test_business_key(spark, base):
    got = _table(cj.upsert_business_key(spark, base), ["first_offset"])
    want = {(k,): v for k, v in model.business_key(base).items()}
    assert got == want


def test_split_batches_give_the_same_table(spark, base):
    """Applying the messages in ordered batches equals applying them at once."""
    spec = REGISTRY["dbo.Orders"]
    msgs = cj.accepted(spark, base, spec.topic)
    state = cj.central_orders(spark, base)
    for part in range(3):
        batch = msgs.where(F.floor(F.col("offset") / 500) == part)
        state = m.status_guard_state(batch, spec.key_cols, spec.names, stored=state)
    rest = msgs.where(F.floor(F.col("offset") / 500) >= 3)
    state = m.status_guard_state(rest, spec.key_cols, spec.names, stored=state)
    direct = cj.orders_central_merge(spark, base)
    assert state.exceptAll(direct).isEmpty() and direct.exceptAll(state).isEmpty()
    # Replaying the last batch changes nothing.
    again = m.status_guard_state(rest, spec.key_cols, spec.names, stored=state)
    assert again.exceptAll(state).isEmpty() and state.exceptAll(again).isEmpty()


def test_key_lookup(spark, base):
    central = _central(base)
    want = {}
    for offset, _, row in model.accepted(base, "dbo.Orders"):
        hit = central.get((row["OrderID"], row["LocationID"]))
        want[offset] = (hit is not None, hit["DbStatus"] if hit else None)
    got = {r["offset"]: (r["found"], r["stored_status"]) for r in cj.key_lookup(spark, base).collect()}
    assert got == want


def test_stored_orders_equal_the_merge(spark, small):
    want = sorted(map(repr, cj.orders_central_merge(spark, small).collect()))
    for write in (cj.table_write, cj.partitioned_central_write):
        assert sorted(map(repr, write(spark, small).collect())) == want
    resent = {(r["OrderID"], r["LocationID"]) for r in cj.snapshot_backfill_apply(spark, small).collect()}
    assert resent >= {(r["OrderID"], r["LocationID"]) for r in model.rows(small, "central_orders")}


def test_a_batch_rewrites_only_its_partitions_and_a_stopped_one_is_finished(spark, small, tmp_path, monkeypatch):
    s, table, batch = REGISTRY["dbo.Orders"], str(tmp_path / "table"), str(tmp_path / "batch")
    real = cj.replace_partitions
    real(cj._placed(cj.central_orders(spark, small), s, 2), table, "site", "bucket")
    files = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "table").rglob("part-*.parquet")}
    before = files()
    msgs = cj.accepted(spark, small, s.topic).where("LocationID = 117")

    def stopped(rows, path, *by):  # half of the partitions are gone when it stops
        real(rows.where("bucket = 0"), path, *by)
        for f in (tmp_path / "table").glob("site=117/bucket=1/part-*"):
            f.unlink()
        raise OSError("made up for the test")

    monkeypatch.setattr(cj, "replace_partitions", stopped)
    with pytest.raises(OSError):
        cj.apply_to_partitions(spark, table, msgs, s, batch, 2)
    monkeypatch.setattr(cj, "replace_partitions", real)
    for _ in range(2):
        cj.apply_to_partitions(spark, table, msgs, s, batch, 2)
    after = files()
    assert {f for f in before if "site=117" not in f} == {f for f in after if after[f] == before.get(f)}
    got = spark.read.schema(s.ddl).parquet(table).select(*s.names).collect()
    want = m.status_guard_state(msgs, s.key_cols, s.names, stored=cj.central_orders(spark, small)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))

"""Stream consumers equal the sequential model, and restarts change nothing."""

import os
import shutil
import time
from collections import Counter

import model
import pytest
from pyspark.sql import functions as F

from syncforge.plans import liveness_jobs as lj
from syncforge.sources.parts import read_parts, write_part
from syncforge.sources.tables import read_table
from syncforge.specs import OPERATIONAL_TOPICS, REGISTRY, STATUS_GUARD
from syncforge.streaming import consumers
from syncforge.streaming import jobs as sj

BATCH_BYTES = sj.BATCH_BYTES


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    """Logs of several files are read in several micro-batches, though these are small."""
    monkeypatch.setattr(sj, "BATCH_BYTES", 1)


def _lenient_model(base):
    central = {(r["OrderID"], r["LocationID"]): r for r in model.rows(base, "central_orders")}
    out = {}
    for r in model.distinct_messages(base):
        if r["topic"] in OPERATIONAL_TOPICS:
            continue
        reason = model.reject_reason(r["topic"], model.decode(r["value"]))
        if reason:
            out[(r["topic"], r["offset"])] = ("reject", reason)
    for topic, spec in REGISTRY.items():
        if spec.operational:
            continue
        if spec.rule == STATUS_GUARD:
            stored = central if topic == "dbo.Orders" else None
            outcomes, _ = model.status_guard(base, topic, stored)
            out.update({(topic, o): v for o, v in outcomes.items()})
        else:
            seen = set()
            for offset, _, row in model.accepted(base, topic):
                key = tuple(row[k] for k in spec.key_cols)
                out[(topic, offset)] = ("update" if key in seen else "insert", None)
                seen.add(key)
    return out


def _same_tables(consumer, base):
    """The consumer's clinical tables, in the ledger and as written, equal those of the model."""
    central = {(r["OrderID"], r["LocationID"]): r for r in model.rows(base, "central_orders")}
    for topic, table in REGISTRY.items():
        if table.operational or topic not in {r["topic"] for r in model.rows(base, "change_messages")}:
            continue
        want = (model.status_guard(base, topic, central if topic == "dbo.Orders" else None)[1]
                if table.rule == STATUS_GUARD else model.latest(base, topic))
        written = consumer.spark.read.schema(table.ddl).parquet(f"{consumer.out}/central/{table.table}").select(*table.names)
        for found in (consumer.central(topic), written):
            got = {tuple(r[k] for k in table.key_cols): r.asDict() for r in found.collect()}
            assert got == want, topic


def _outcomes(df):
    rows = df.collect()
    found = {(r["topic"], r["offset"]): (r["outcome"], r["reason"]) for r in rows}
    assert len(found) == len(rows)
    return found


def _split_log(spark, base, folder, name="change_messages", order=(2, 0, 1), by="offset"):
    """The tables of ``base`` with a log in three files: later messages in earlier files, and some rows repeated."""
    folder.mkdir(exist_ok=True)
    for other in os.listdir(base):
        if other != f"{name}.parquet" and not (folder / other).exists():
            os.symlink(os.path.join(base, other), folder / other)
    log = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    log = log.withColumn("_at", F.unix_micros(F.col("timestamp").cast("timestamp")) if by == "timestamp" else F.col(by))
    cuts = [0, *log.approxQuantile("_at", [0.3, 0.7], 0), 1 << 60]
    for k in order:
        part = log.where((F.col("_at") >= cuts[k]) & (F.col("_at") < cuts[k + 1]))
        again = log.where(((F.col("_at") < cuts[k]) | (F.col("_at") >= cuts[k + 1])) & (F.col("offset") % 50 == 0))
        part.unionByName(again).drop("_at").coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))
        time.sleep(1.1)  # files are read in the order of their time
    return str(folder)


def test_files_in_any_order_give_the_same_result(spark, small, tmp_path):
    split = _split_log(spark, small, tmp_path / "tables")
    want = {(r["topic"], r["offset"]) for r in model.distinct_messages(small)}
    got = [(r["topic"], r["offset"]) for r in sj.topic_subscribe(spark, split).collect()]
    assert len(got) == len(want) and set(got) == want
    consumer = sj.clinical(spark, split, str(tmp_path / "out"))
    assert _outcomes(consumer.outcomes()) == _lenient_model(small)
    _same_tables(consumer, small)


@pytest.mark.parametrize("by", ["timestamp", "offset"])
def test_batches_do_not_depend_on_files(spark, small, tmp_path, by):
    """Late messages move the later ones to other batches, and failed batches are kept whole."""
    consumer = sj.operational(spark, _split_log(spark, small, tmp_path / "tables", by=by), batch_size=7)
    outcomes = consumer.outcomes().collect()
    got = {(r["topic"], r["offset"]): (r["batch"], r["outcome"]) for r in outcomes}
    want = _atomic_model(small, 7)
    assert len(outcomes) == len(got) and got == want
    kept = {(r["topic"], r["offset"]): r["batch"] for r in consumer.quarantined().collect()}
    assert kept == {k: batch for k, (batch, outcome) in want.items() if outcome == "quarantined"}


def test_a_run_stopped_at_any_write_is_finished_by_the_next(spark, small, tmp_path, monkeypatch):
    """Every write of the consumer fails once, before or after it is done."""
    real, calls, stops = {n: getattr(consumers, n) for n in ("write_part", "replace_partitions")}, [0], set()

    def failing(name):
        def write(*args, **kwargs):
            calls[0] += 1
            now = calls[0]
            if now % 2:
                real[name](*args, **kwargs)
            if now not in stops and now < 7:
                stops.add(now)
                raise OSError("made up for the test")
            if not now % 2:
                real[name](*args, **kwargs)
        return write

    for name in real:
        monkeypatch.setattr(consumers, name, failing(name))
    for _ in range(20):
        try:
            outcomes = sj.stream_restart_recovery(spark, small, str(tmp_path))
            break
        except Exception as stopped:
            assert "made up for the test" in str(stopped)
    assert len(stops) == 6 and _outcomes(outcomes) == _lenient_model(small)
    _same_tables(sj.clinical(spark, small, str(tmp_path)), small)


def test_two_processes_in_turn_keep_all_tables(spark, small, tmp_path):
    """The second run gets only what arrived since, and some of it belongs before what the first one had."""
    whole, first = _split_log(spark, small, tmp_path / "whole"), tmp_path / "first"
    first.mkdir()
    for name in os.listdir(whole):
        os.symlink(os.path.join(whole, name), first / name)
    log = first / "change_messages.parquet"
    log.unlink()
    log.mkdir()
    files = sorted((f for f in os.listdir(f"{whole}/change_messages.parquet") if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(f"{whole}/change_messages.parquet/{f}"))
    for name in files[:2]:
        shutil.copy2(f"{whole}/change_messages.parquet/{name}", log / name)
    out = str(tmp_path / "out")
    sj.standing_consumer(spark, str(first), out)
    for name in files[2:]:
        shutil.copy2(f"{whole}/change_messages.parquet/{name}", log / name)
    rows = sj.standing_consumer(spark, str(first), out).collect()
    got = {(r["topic"], r["offset"]): r["outcome"] for r in rows}
    want = {k: v[0] for k, v in _lenient_model(small).items()} | {k: v[1] for k, v in _atomic_model(small).items()}
    admin = {(r["topic"], r["offset"]) for r in model.distinct_messages(small, "admin_messages")}
    assert len(got) == len(rows) and got.keys() == want.keys() | admin
    assert {k: v for k, v in got.items() if k not in admin} == want
    fresh = sj.standing_consumer(spark, small)
    assert {(r["topic"], r["offset"]): r["outcome"] for r in fresh.collect()} == got


def _operational_model(base, size=200, corrections=()):
    """Outcomes and tables of messages applied one by one; ``corrections`` release the batches that they make valid."""
    better = {(r["topic"], r["offset"]): r["value"] for r in corrections}
    msgs = [r for r in model.distinct_messages(base) if r["topic"] in OPERATIONAL_TOPICS]
    msgs.sort(key=lambda r: (r["timestamp"], r["topic"], r["offset"]))
    tables = {t: {} for t in OPERATIONAL_TOPICS}
    out = {}
    for start in range(0, len(msgs), size):
        batch, number = msgs[start:start + size], start // size + 1
        decoded = [(r, model.decode(r["value"])) for r in batch]
        bad = lambda rows: any(model.reject_reason(r["topic"], f) for r, f in rows)
        if bad(decoded):
            decoded = [(r, model.decode(better.get((r["topic"], r["offset"]), r["value"]))) for r in batch]
        if bad(decoded):
            out |= {(r["topic"], r["offset"]): (number, "quarantined") for r in batch}
            continue
        for r, f in decoded:
            topic, offset, spec = r["topic"], r["offset"], REGISTRY[r["topic"]]
            row, table = model.typed_row(f, spec), tables[topic]
            key = tuple(row[k] for k in spec.key_cols)
            if spec.rule in ("version_log", "business_key") and not model.apply_flag(topic, row):
                out[topic, offset] = (number, "skip")
                continue
            if None in key:  # only mappings get here, each a row of its own
                key = (*key, offset)
            if spec.rule == "version_log":
                row["IsSync"] = 1
            first, _, old = table.get(key, (offset, offset, row))
            if spec.rule == "business_key":
                row |= {"Id": old["Id"], "CreateDate": old["CreateDate"]}
            out[topic, offset] = (number, "update" if key in table else "insert")
            table[key] = (first, offset, row)
    return out, tables


def _atomic_model(base, size=200):
    return _operational_model(base, size)[0]


def _operational_rows(consumer):
    return {(t, r["first_offset"]): (r["last_offset"], {c: r[c] for c in REGISTRY[t].names})
            for t in OPERATIONAL_TOPICS for r in consumer.central_rows(t).collect()}


def test_corrected_batches_take_their_place(spark, base, size=3):
    corrections = model.rows(base, "message_corrections")
    consumer = sj.operational(spark, base, size)
    stayed, _ = _operational_model(base, size)
    released, tables = _operational_model(base, size, corrections)
    assert stayed != released
    for _ in range(2):  # the second time changes nothing
        consumer.replay(read_table(spark, base, "message_corrections"))
        got = {(r["topic"], r["offset"]): (r["batch"], r["outcome"]) for r in consumer.outcomes().collect()}
        assert got == released
        assert _operational_rows(consumer) == {(t, first): (last, row) for t, rows in tables.items() for first, last, row in rows.values()}


def test_atomic_consumer(spark, base):
    got = {(r["topic"], r["offset"]): (r["batch"], r["outcome"])
           for r in sj.stream_apply_atomic(spark, base).collect()}
    assert got == _atomic_model(base)


def test_atomic_consumer_small_batches(spark, base):
    """With batches of 10 some batches apply, exercising carried state."""
    got = {(r["topic"], r["offset"]): (r["batch"], r["outcome"])
           for r in sj.stream_apply_atomic(spark, base, batch_size=10).collect()}
    want = _atomic_model(base, 10)
    assert got == want
    assert any(o != "quarantined" for _, o in want.values())


def test_subscribe_and_tail(spark, base):
    msgs = model.distinct_messages(base)
    got = sj.topic_subscribe(spark, base)
    assert got.count() == len(msgs)
    assert got.select("topic", "offset").distinct().count() == len(msgs)
    tail = {r["offset"]: r["valid"] for r in sj.topic_tail(spark, base).collect()}
    assert tail == {r["offset"]: model.decode(r["value"]) is not None
                    for r in msgs if r["topic"] == "dbo.Orders"}


def test_volume_by_hour(spark, base):
    want = {}
    for r in model.distinct_messages(base):
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        n, bad = want.get((r["topic"], hour), (0, 0))
        want[(r["topic"], hour)] = (n + 1, bad + (model.decode(r["value"]) is None))
    got = {(r["topic"], r["hour"]): (r["messages"], r["undecodable"])
           for r in sj.message_volume_by_hour(spark, base).collect()}
    assert got == want


def test_monitor_stream_equals_batch(spark, small, tmp_path):
    """Also with heartbeats out of order and delivered again in other files."""
    split = _split_log(spark, small, tmp_path / "tables", "heartbeat_messages")
    for stream, batch in ((sj.liveness_monitor, lj.liveness_state), (sj.producer_outages, lj.producer_outages_batch)):
        want = batch(spark, small)
        for tables in (small, split):
            got = stream(spark, tables)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_every_applied_message_is_acknowledged_once(spark, small):
    consumer = sj.operational(spark, small, 5)
    applied = {k for k, (_, outcome) in _atomic_model(small, 5).items() if outcome != "quarantined"}
    tries = []

    def publish(*args, **kwargs):
        write_part(*args, **kwargs)
        tries.append(1)
        if len(tries) < 3:
            raise OSError("made up for the test")

    for _ in range(2):
        acks = sj.publish_acks(consumer, publish).collect()
        assert applied and sorted((r["table"], r["offset"]) for r in acks) == sorted(applied)
    fields = {(r["topic"], r["offset"]): model.decode(r["value"]) for r in model.distinct_messages(small)}
    for r in acks:
        row = model.typed_row(fields[r["table"], r["offset"]], REGISTRY[r["table"]])
        assert (r["record_id"], r["location"]) == (row[REGISTRY[r["table"]].first_col], row[REGISTRY[r["table"]].location_col])
    consumer.replay(read_table(spark, small, "message_corrections"))
    more = {(r["table"], r["offset"]) for r in sj.publish_acks(consumer).collect()}
    assert more > applied

    def never(*args, **kwargs):
        tries.append(1)
        raise OSError("made up for the test")

    tries.clear()
    with pytest.raises(OSError):
        sj.publish_acks(consumer, never)
    assert len(tries) == sj.ATTEMPTS


def test_summary_and_alerts(spark, small):
    want = Counter((batch, topic, outcome) for (topic, _), (batch, outcome) in _atomic_model(small, 20).items())
    got = {(r["batch"], r["topic"], r["outcome"]): r for r in sj.batch_summary(spark, small, 20).collect()}
    assert {k: r["messages"] for k, r in got.items()} == want
    assert all(r["failed"] == (k[2] == "quarantined") for k, r in got.items())


@pytest.mark.parametrize("name", ["change_messages", "heartbeat_messages"])
def test_small_files_share_a_micro_batch(spark, small, tmp_path, monkeypatch, name):
    """A log's number of files doesn't set the number of micro-batches, each of which has a fixed cost."""
    split, seen = _split_log(spark, small, tmp_path / "tables", name), []
    rows = spark.read.parquet(f"{split}/{name}.parquet").count()
    for size in (BATCH_BYTES, 1):
        monkeypatch.setattr(sj, "BATCH_BYTES", size)
        sizes = []
        consumers.run_stream(sj.log_stream(spark, split, name), lambda batch, _: sizes.append(batch.count()), str(tmp_path / str(size)))
        seen.append((len(sizes), sum(sizes)))
    assert seen == [(1, rows), (3, rows)]


def test_heartbeats_are_decoded_once(spark, small, monkeypatch, capsys):
    """Heartbeats and quarantine are both written from the messages decoded before."""
    def write(rows, *args, **kwargs):
        rows.explain()
        write_part(rows, *args, **kwargs)

    monkeypatch.setattr(sj, "write_part", write)
    sj.producer_outages(spark, small)
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_joins_with_parts_not_written_yet_fall_away(spark, tmp_path):
    """A first micro-batch has nothing stored to compare with, and spends no job on it."""
    stored = read_parts(spark, str(tmp_path / "none"), consumers.LEDGER_DDL)
    assert stored.count() == 0 and stored.schema["key"].dataType.simpleString() == "array<bigint>"
    joined = spark.range(10).join(stored.select("offset"), F.col("id") == F.col("offset"), "left_anti")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 10


def test_only_what_decides_is_ranked(spark, small, monkeypatch):
    """Operational messages are put in order without their contents, which are long."""
    ranked, real = [], consumers.global_rank
    monkeypatch.setattr(consumers, "global_rank", lambda rows, *args, **kwargs: ranked.append(rows.columns) or real(rows, *args, **kwargs))
    sj.batch_summary(spark, small, 20)
    assert ranked and not any({"value", "fields"} & set(columns) for columns in ranked)


def test_replay_decodes_corrected_messages_only(spark, small, monkeypatch):
    consumer, decoded, real = sj.operational(spark, small, 5), [], consumers.with_decoded
    held = {(r["topic"], r["offset"]) for r in consumer.quarantined().collect()}
    monkeypatch.setattr(consumers, "with_decoded", lambda rows: decoded.append(rows.count()) or real(rows))
    corrections = read_table(spark, small, "message_corrections")
    consumer.replay(corrections)
    assert decoded == [len(held & {(r["topic"], r["offset"]) for r in corrections.collect()})]


def test_outcomes_join_messages_without_sorting_them(spark, small, monkeypatch, capsys):
    """Neither the join nor the write of the ledger sorts whole messages."""
    def write(rows, path, **part):
        if path.endswith("ledger"):
            rows.explain()
        write_part(rows, path, **part)

    monkeypatch.setattr(consumers, "write_part", write)
    sj.stream_restart_recovery(spark, small)
    assert "ShuffledHashJoin [offset" in capsys.readouterr().out


def test_all_tables_are_written_from_one_pass_over_the_ledger(spark, small, monkeypatch):
    """The first time and after a replay, which changes some sites only."""
    write = consumers.CentralConsumer.write_tables
    monkeypatch.setattr(consumers.CentralConsumer, "write_tables", lambda self: None)
    consumer = sj.operational(spark, small, 5)
    for step in ("first", "replay"):
        if step == "replay":
            consumer.replay(read_table(spark, small, "message_corrections"))
        with monkeypatch.context() as counted:
            reads, rows = [], consumer.rows
            counted.setattr(consumer, "rows", lambda *args: reads.append(args) or rows(*args))
            write(consumer)
        assert len(reads) == 1, step
        for topic in OPERATIONAL_TOPICS:
            table = REGISTRY[topic]
            want = Counter(map(tuple, consumer.central(topic).collect()))
            written = spark.read.schema(table.ddl).parquet(f"{consumer.out}/central/{table.table}").select(*table.names)
            assert want and Counter(map(tuple, written.collect())) == want, (step, topic)

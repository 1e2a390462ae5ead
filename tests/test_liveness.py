"""Liveness: heartbeat upsert, sweep boundaries, late arrivals, outages."""

import datetime as dt

import model

from syncforge.operators import liveness as lv
from syncforge.plans import liveness_jobs as lj
from syncforge.plans.common import DEFAULT_AS_OF, DEFAULT_TIMEOUT


def _upserted(base):
    table = {r["producer_id"]: dict(r) for r in model.rows(base, "producer_status")}
    for h in model.heartbeats(base):
        table[h["producer_id"]] = {k: h[k] for k in lv.STATUS_COLUMNS if k != "status"}
        table[h["producer_id"]]["status"] = 1
    return table


def test_heartbeat_upsert(spark, base):
    got = {r["producer_id"]: r.asDict() for r in lj.heartbeat_upsert(spark, base).collect()}
    assert got == _upserted(base)


def test_sweep_boundary(spark):
    as_of = dt.datetime(2024, 3, 10, 12, 0, 0)
    rows = [("a", "n", "1", as_of - dt.timedelta(seconds=60), 1),
            ("b", "n", "1", as_of - dt.timedelta(seconds=61), 1),
            ("c", "n", "1", as_of - dt.timedelta(seconds=600), 0),
            ("d", "n", "1", as_of + dt.timedelta(seconds=5), 0)]
    df = spark.createDataFrame(rows, "producer_id string, producer_name string, location_id string, "
                                     "last_heartbeat timestamp_ntz, status int")
    got = {r["producer_id"]: r["status"] for r in lv.liveness_sweep(df, as_of, 60).collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": 0}


def test_monitor_and_alerts(spark, base):
    table = _upserted(base)
    limit = DEFAULT_AS_OF - dt.timedelta(seconds=DEFAULT_TIMEOUT)
    for r in table.values():
        if r["last_heartbeat"] < limit:
            r["status"] = 0
    got = {r["producer_id"]: r.asDict() for r in lj.liveness_state(spark, base).collect()}
    assert got == table
    was_alive = {r["producer_id"] for r in model.rows(base, "producer_status") if r["status"] == 1}
    heard = {h["producer_id"] for h in model.heartbeats(base)}
    want = {p: int((DEFAULT_AS_OF - r["last_heartbeat"]).total_seconds() // 1)
            for p, r in table.items() if r["status"] == 0 and p in (was_alive | heard)}
    alerts = {r["producer_id"]: r["silent_seconds"] for r in lj.dead_site_alerts(spark, base).collect()}
    assert alerts == want


def test_late_arrivals(spark, base):
    newest, want = {}, {}
    for h in model.heartbeats(base):
        p = h["producer_id"]
        if p in newest and h["last_heartbeat"] < newest[p]:
            want[h["offset"]] = (p, h["last_heartbeat"], newest[p])
        newest[p] = max(newest.get(p, h["last_heartbeat"]), h["last_heartbeat"])
    got = {r["offset"]: (r["producer_id"], r["heartbeat_time"], r["newest_before"])
           for r in lj.heartbeat_late_arrivals(spark, base).collect()}
    assert got == want


def test_outages(spark, base):
    times = {}
    for h in model.heartbeats(base):
        times.setdefault(h["producer_id"], set()).add(h["last_heartbeat"])
    want = set()
    for p, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > DEFAULT_TIMEOUT:
                want.add((p, a, b, (b - a).total_seconds()))
        if (DEFAULT_AS_OF - ts[-1]).total_seconds() > DEFAULT_TIMEOUT:
            want.add((p, ts[-1], None, (DEFAULT_AS_OF - ts[-1]).total_seconds()))
    got = {(r["producer_id"], r["gap_start"], r["gap_end"], r["seconds"])
           for r in lj.producer_outages_batch(spark, base).collect()}
    assert got == want


def test_quarantine_reasons(spark, base):
    want = {}
    for r in model.distinct_messages(base, "heartbeat_messages"):
        f = model.decode(r["value"])
        if f is None:
            want[r["offset"]] = "undecodable"
        elif f.get("producer_id") is None:
            want[r["offset"]] = "missing producer"
        elif "producer_name" not in f or "location_id" not in f:
            want[r["offset"]] = "missing field"
        elif model.to_ts(f.get("timestamp")) is None:
            want[r["offset"]] = "bad timestamp"
    got = {r["offset"]: r["reason"] for r in lj.heartbeat_quarantine(spark, base).collect()}
    assert got == want


def test_site_rollup_counts_every_producer(spark, base):
    want = {}
    for r in lj.liveness_state(spark, base).collect():
        alive, dead = want.get(r["location_id"], (0, 0))
        want[r["location_id"]] = (alive + (r["status"] == 1), dead + (r["status"] == 0))
    got = {r["location_id"]: (r["alive"], r["dead"]) for r in lj.heartbeat_site_rollup(spark, base).collect()}
    assert got == want and sum(map(sum, got.values())) > 0


def test_history_equals_a_monitor_that_acts_out_every_minute(spark, base):
    as_of, timeout, minute = DEFAULT_AS_OF, dt.timedelta(seconds=60), dt.timedelta(minutes=1)
    arrived = {r["offset"]: r["timestamp"] for r in model.distinct_messages(base, "heartbeat_messages")}
    beats = sorted((arrived[h["offset"]], h["offset"], h["producer_id"], h["last_heartbeat"]) for h in model.heartbeats(base))
    beats = [b for b in beats if b[0] <= as_of]
    state = {r["producer_id"]: [r["status"], r["last_heartbeat"]] for r in model.rows(base, "producer_status")}
    want, first = [], beats[0][0]
    sweep = first.replace(second=0, microsecond=0)
    sweep += minute * (sweep < first)
    k = 0
    while sweep <= as_of or k < len(beats):
        while k < len(beats) and (beats[k][0] <= sweep or sweep > as_of):
            at, _, producer, last = beats[k]
            if state.get(producer, [0])[0] != 1:
                want.append((producer, at, 1, last))
            state[producer] = [1, last]
            k += 1
        if sweep <= as_of:
            for producer, (status, last) in state.items():
                if status != 0 and last < sweep - timeout:
                    want.append((producer, sweep, 0, last))
                    state[producer][0] = 0
        sweep += minute
    got = [tuple(r) for r in lj.liveness_history(spark, base).select("producer_id", "changed_at", "status", "last_heartbeat").collect()]
    assert sorted(got) == sorted(want) and any(status == 0 for _, _, status, _ in want)

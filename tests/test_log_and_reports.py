"""Jobs over whole logs and reporting tables against one-message-at-a-time versions."""

import datetime as dt
from collections import Counter, defaultdict

import model
import numpy as np
import pytest

from syncforge.plans import central_jobs as cj
from syncforge.plans import extract_jobs as ej
from syncforge.plans import log_jobs as lj
from syncforge.plans import report_jobs as rj
from syncforge.plans.common import DEFAULT_AS_OF
from syncforge.specs import BUSINESS_KEY, REGISTRY, SITE_TABLES, STATUS_GUARD, VERSION_LOG


def _central_table(base, topic):
    rule = REGISTRY[topic].rule
    if rule == STATUS_GUARD:
        return model.status_guard(base, topic)[1]
    if rule == VERSION_LOG:
        return model.version_log(base)
    return model.business_key(base) if rule == BUSINESS_KEY else model.latest(base, topic)


def test_compacted_log_rebuilds_every_table(spark, base, tmp_path):
    compact = lj.compact_change_log(spark, base)
    compact.write.parquet(str(tmp_path / "change_messages.parquet"))
    assert 0 < compact.count() < len(model.distinct_messages(base))
    for topic in REGISTRY:
        assert _central_table(str(tmp_path), topic) == _central_table(base, topic)
    again = lj.compact_change_log(spark, str(tmp_path))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, compact.collect()))


def test_schema_drift(spark, base):
    want = Counter()
    for r in model.distinct_messages(base) + model.distinct_messages(base, "admin_messages"):
        fields = model.decode(r["value"])
        if fields is None or r["topic"] not in REGISTRY:
            continue
        types = dict(REGISTRY[r["topic"]].columns)
        for name in {*fields, *types}:
            if name not in fields:
                state = "absent"
            elif fields[name] is None:
                state = "nulls"
            else:
                usable = name not in types or model.typed_value(fields, name, types[name]) is not None
                state = "usable" if usable else "unusable"
            want[r["topic"], name, name in types, state] += 1
    got = lj.schema_drift_report(spark, base).collect()
    assert len({(r.topic, r.field) for r in got}) == len(got)
    assert want == +Counter({(r.topic, r.field, r.registered, state): r[state]
                             for r in got for state in ("absent", "nulls", "unusable", "usable")})


def test_admin_tables(spark, base):
    want = {}
    for r in sorted(model.distinct_messages(base, "admin_messages"), key=lambda r: r["offset"]):
        fields = model.decode(r["value"])
        if model.reject_reason(r["topic"], fields) is None:
            spec = REGISTRY[r["topic"]]
            row = model.typed_row(fields, spec)
            text = {c: v.isoformat() if hasattr(v, "isoformat") else v if v is None else str(v) for c, v in row.items()}
            want[r["topic"], row[spec.first_col], row["LocationID"]] = text
    got = cj.admin_tables_merge(spark, base).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: r.fields for r in got} == want


def test_orders_history(spark, base):
    versions = {(r["OrderID"], r["LocationID"]): [(r, None)] for r in model.rows(base, "central_orders")}
    outcomes, newest = model.status_guard(base, cj.ORDERS, {k: v[0][0] for k, v in versions.items()})
    arrived = {r["offset"]: r["timestamp"] for r in model.distinct_messages(base) if r["topic"] == cj.ORDERS}
    for offset, _, row in model.accepted(base, cj.ORDERS):
        if outcomes[offset][0] in ("insert", "update"):
            versions.setdefault((row["OrderID"], row["LocationID"]), []).append((row, arrived[offset]))
    want = {}
    for key, rows in versions.items():
        ends = [since for _, since in rows[1:]] + [None]
        for n, ((row, since), until) in enumerate(zip(rows, ends), 1):
            want[*key, n] = row | {"version": n, "valid_from": since, "valid_to": until}
        assert rows[-1][0] == newest[key]
    got = rj.orders_history(spark, base).collect()
    assert len(got) == len(want) and {(r.OrderID, r.LocationID, r.version): r.asDict() for r in got} == want


def test_lost_rows_are_sent_again(spark, base):
    delivered = set()
    for r in model.distinct_messages(base):
        fields = model.decode(r["value"])
        if fields is not None and r["topic"] in REGISTRY:
            spec = REGISTRY[r["topic"]]
            delivered.add((r["topic"], *(model.typed_value(fields, c, "bigint") for c in (spec.first_col, spec.location_col))))
    want = Counter()
    for site in SITE_TABLES:
        for r in model.rows(base, site.source):
            key = (site.topic, next(iter(r.values())), r["LocationID"])
            if r["IsSync"] == 1 and (not site.status_gate or 1 <= (r["DbStatus"] or 0) <= 5) and key not in delivered:
                want[key] += 1
    assert want and Counter(map(tuple, ej.lost_rows_resend(spark, base).collect())) == want


def test_report_has_every_result_once(spark, base):
    got = Counter((r.ResultID, r.LocationID) for r in rj.lab_results_report(spark, base).collect())
    assert got == Counter((r["ResultID"], r["LocationID"]) for r in model.rows(base, "test_parameters"))


def test_turnaround_times(spark, base):
    received, groups = defaultdict(list), defaultdict(list)
    for r in model.rows(base, "test_parameters"):
        received[r["OrderID"], r["LocationID"]].append(r["ResultReceivedDate"])
    for r in model.rows(base, "lab_orders"):
        dates, taken = received.get((r["OrderID"], r["LocationID"]), [None]), r["Samplecollectiontime"]
        done = taken is not None and None not in dates
        groups[r["LocationID"], r["TestCode"]].append((max(dates) - taken).total_seconds() / 60 if done else None)
    got = {(r["LocationID"], r["TestCode"]): r for r in rj.turnaround_times(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, minutes in groups.items():
        done = [m for m in minutes if m is not None]
        assert (got[key]["orders"], got[key]["finished"]) == (len(minutes), len(done))
        want = np.quantile(done, [0.5, 0.9]).tolist() if done else [None, None]
        assert [got[key]["median"], got[key]["p90"]] == (pytest.approx(want) if done else want)


def test_broken_references(spark, base):
    central = {(r["OrderID"], r["LocationID"]): r for r in model.rows(base, "central_orders")}
    tables = {t: model.status_guard(base, t, central if t == "dbo.Orders" else None)[1] if REGISTRY[t].rule == STATUS_GUARD
              else model.latest(base, t) for t in rj.REFERENCES}
    keys = {t: {(r[REGISTRY[t].first_col], r["LocationID"]) for r in rows.values()} for t, rows in tables.items()}
    want = sorted((t, r[REGISTRY[t].first_col], r["LocationID"], c, r[c]) for t, rows in tables.items() for r in rows.values()
                  for c, target in rj.REFERENCES[t].items() if r[c] is not None and (r[c], r["LocationID"]) not in keys[target])
    assert sorted(map(tuple, rj.broken_references(spark, base).collect())) == want != []


def test_stuck_extractors(spark, base):
    alive, pending, arrived = Counter(), Counter(), {}
    producers = {r["producer_id"]: (r["location_id"], r["last_heartbeat"], r["status"]) for r in model.rows(base, "producer_status")}
    producers |= {h["producer_id"]: (h["location_id"], h["last_heartbeat"], 1) for h in model.heartbeats(base)}
    for site, last, status in producers.values():
        alive[model.to_int(site)] += status == 1 and last >= DEFAULT_AS_OF - dt.timedelta(hours=12)
    for r in ej.incremental_messages(spark, base).select("LocationID").collect():
        pending[r[0]] += 1
    for r in model.distinct_messages(base):
        fields = model.decode(r["value"])
        if fields is not None and r["topic"] in {s.topic for s in SITE_TABLES}:
            site = model.to_int(fields.get("LocationID"))
            arrived[site] = max(arrived.get(site, r["timestamp"]), r["timestamp"])
    for quiet in (60.0, 86400.0):
        since = DEFAULT_AS_OF - dt.timedelta(seconds=quiet)
        want = {(s, n, pending[s], arrived.get(s)) for s, n in alive.items() if n and pending[s] and (s not in arrived or arrived[s] < since)}
        got = rj.stuck_extractors(spark, base, timeout=43200.0, quiet=quiet).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)

"""A plain-Python model of the consumer: messages applied one at a time.

Used by the tests as the brute-force answer the Spark jobs must equal.  It
reads the same Parquet tables with pyarrow and folds messages in order,
exactly as a single-threaded consumer would.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from syncforge.specs import REGISTRY, TableSpec

INT_RE = re.compile(r"-?[0-9]+")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?")


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def distinct_messages(base: str, name: str = "change_messages") -> list[dict]:
    seen, out = set(), []
    for r in rows(base, name):
        k = (r["topic"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def decode(value: bytes) -> dict | None:
    """Member texts of one JSON object, or None when not one object."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v)
    return out


def to_int(text):
    if text is None:
        return None
    if INT_RE.fullmatch(text):
        return int(text)
    return {"true": 1, "false": 0}.get(text)


def to_ts(text):
    if text is None or not TS_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def typed_value(fields: dict, name: str, sql_type: str):
    text = fields.get(name)
    if sql_type in ("bigint", "int"):
        return to_int(text)
    if sql_type == "timestamp_ntz":
        return to_ts(text)
    return text


def typed_row(fields: dict, spec: TableSpec) -> dict:
    return {c: typed_value(fields, c, t) for c, t in spec.columns}


def reject_reason(topic: str, fields: dict | None) -> str | None:
    if fields is None:
        return "undecodable"
    spec = REGISTRY.get(topic)
    if spec is None:
        return "unknown topic"
    if typed_value(fields, spec.first_col, spec.type_of(spec.first_col)) is None:
        return "missing key"
    loc = typed_value(fields, spec.location_col, "bigint")
    if loc is None or (not spec.operational and loc == 0):
        return "missing location"
    if spec.table == "MachineMapping" and ("MachineFId" not in fields or "TestParamFID" not in fields):
        return "missing business key"
    return None


def accepted(base: str, topic: str) -> list[tuple[int, dict, dict]]:
    """(offset, fields, typed row) of a topic's valid messages, in offset order."""
    spec = REGISTRY[topic]
    out = []
    for r in distinct_messages(base):
        if r["topic"] != topic:
            continue
        f = decode(r["value"])
        if reject_reason(topic, f) is None:
            out.append((r["offset"], f, typed_row(f, spec)))
    out.sort(key=lambda x: x[0])
    return out


def status_guard(base: str, topic: str, stored: dict | None = None):
    """Sequential status-guarded fold: (outcomes by offset, final table)."""
    spec = REGISTRY[topic]
    table = dict(stored or {})
    outcomes = {}
    for offset, fields, row in accepted(base, topic):
        key = tuple(row[k] for k in spec.key_cols)
        if key not in table:
            table[key] = row
            outcomes[offset] = ("insert", None)
            continue
        current = table[key]["DbStatus"]
        if current is None:
            outcomes[offset] = ("reject", "frozen row")
            continue
        if "DbStatus" in fields and row["DbStatus"] is None:
            outcomes[offset] = ("reject", "null status")
            continue
        incoming = row["DbStatus"] if "DbStatus" in fields else 0
        if incoming > current:
            table[key] = row
            outcomes[offset] = ("update", None)
        else:
            outcomes[offset] = ("skip", None)
    return outcomes, table


def latest(base: str, topic: str) -> dict:
    spec = REGISTRY[topic]
    table = {}
    for _, _, row in accepted(base, topic):
        table[tuple(row[k] for k in spec.key_cols)] = row
    return table


def apply_flag(topic: str, row: dict) -> bool:
    ok = row["IsSync"] == 0
    if topic == "dbo.MachineMapping":
        ok = ok and row["IsDeleted"] != 1
    return ok


def version_log(base: str) -> dict:
    topic = "dbo.AppVersionLog"
    table = {}
    for _, _, row in accepted(base, topic):
        if apply_flag(topic, row):
            table[(row["Id"], row["CenterId"])] = dict(row, IsSync=1)
    return table


def business_key(base: str) -> dict:
    """Mapping table keyed by the creating message's offset."""
    topic = "dbo.MachineMapping"
    by_key: dict = {}
    table: dict = {}
    for offset, _, row in accepted(base, topic):
        if not apply_flag(topic, row):
            continue
        key = (row["MachineFId"], row["TestParamFID"], row["LocationID"])
        if row["MachineFId"] is None or row["TestParamFID"] is None or key not in by_key:
            table[offset] = dict(row, first_offset=offset)
            if row["MachineFId"] is not None and row["TestParamFID"] is not None:
                by_key[key] = offset
            continue
        first = by_key[key]
        kept = {"Id": table[first]["Id"], "CreateDate": table[first]["CreateDate"]}
        table[first] = dict(row, **kept, first_offset=first)
    return table


def heartbeats(base: str) -> list[dict]:
    out = []
    for r in sorted(distinct_messages(base, "heartbeat_messages"), key=lambda r: r["offset"]):
        f = decode(r["value"])
        if f is None or f.get("producer_id") is None:
            continue
        if "producer_name" not in f or "location_id" not in f:
            continue
        ts = to_ts(f.get("timestamp"))
        if ts is None:
            continue
        out.append({"offset": r["offset"], "producer_id": f["producer_id"],
                    "producer_name": f["producer_name"], "location_id": f["location_id"],
                    "last_heartbeat": ts})
    return out

"""Result checks, the masked log and the index of people against plain versions."""

import re
from collections import defaultdict
from decimal import Decimal

import model
from pyspark.sql import functions as F

from syncforge.operators import masking
from syncforge.operators.matching import birth_date, plain_name, same_people
from syncforge.plans import log_jobs, result_checks
from syncforge.specs import REGISTRY

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def test_missed_corrections(spark, base):
    table, seen, by_key = {}, set(), defaultdict(list)
    accepted = {o: (f, row) for o, f, row in model.accepted(base, result_checks.RESULTS)}
    outcomes = model.status_guard(base, result_checks.RESULTS)[0]
    for r in sorted(model.distinct_messages(base), key=lambda r: r["offset"]):
        if r["topic"] != result_checks.RESULTS or r["offset"] not in accepted:
            continue
        fields, row = accepted[r["offset"]]
        key = row["ResultID"], row["LocationID"]
        if outcomes[r["offset"]][0] in ("insert", "update"):
            table[key] = r["offset"], row["Result"]
        if r["value"] not in seen and "Result" in fields:
            by_key[key].append((r["offset"], row["Result"]))
        seen.add(r["value"])
    want = set()
    for key, (offset, result) in table.items():
        later = [m for m in by_key[key] if m[0] > offset]
        if later and later[-1][1] != result:
            want.add((*key, offset, result, *later[-1]))
    got = result_checks.missed_corrections(spark, base).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def _failed_controls(base):
    controls = defaultdict(list)
    for r in model.latest(base, "dbo.QCIntegrationTable").values():
        time, limits = model.to_ts(r["DateTimeofResult"]), re.fullmatch(f"({NUMBER})-({NUMBER})", r["ReferenceRange"] or "")
        if time and limits and re.fullmatch(NUMBER, r["ResultValue"] or ""):
            low, value, high = map(Decimal, (limits[1], r["ResultValue"], limits[2]))
            controls[r["LocationId"], r["MachineFid"], r["Parameter"]].append((time, r["QCID"], not low <= value <= high))
    for r in model.rows(base, "test_parameters"):
        key = r["LocationID"], r["MachineFID"], r["ParameterCode"]
        before = [c for c in controls.get(key, []) if r["ResultReceivedDate"] and c[0] <= r["ResultReceivedDate"]]
        if None not in key and before and max(before)[2]:
            yield r["ResultID"], r["LocationID"], max(before)[1], max(before)[0]


def test_results_after_failed_control(spark, base):
    got = result_checks.results_after_failed_control(spark, base).collect()
    assert sorted(map(tuple, got)) == sorted(_failed_controls(base))


def test_controls_of_the_same_moment_and_earlier_hours(spark):
    controls = spark.sql("""SELECT 1 AS k, time, struct(time, id, failed) AS control FROM VALUES
        (timestamp_ntz'2024-03-01 10:00:00', 1, true), (timestamp_ntz'2024-03-01 10:00:00', 2, false),
        (timestamp_ntz'2024-03-01 12:30:00', 3, true) AS t(time, id, failed)""")
    results = spark.sql("""SELECT 1 AS k, time, n, true AS is_result FROM VALUES (timestamp_ntz'2024-03-01 09:59:59', 1),
        (timestamp_ntz'2024-03-01 10:00:00', 2), (timestamp_ntz'2024-03-01 12:29:59', 3), (timestamp_ntz'2024-03-01 12:30:00', 4),
        (timestamp_ntz'2024-03-09 00:00:00', 5) AS t(time, n)""")
    got = result_checks.latest_controls(controls, results, ["k"]).select("n", "control.id").collect()
    assert dict(map(tuple, got)) == {1: None, 2: 2, 3: 2, 4: 3, 5: 3}


def test_numbers_compare_exactly(spark):
    texts = ["0", "-0.0", "1", "01.50", "1.5", "1.50000000000000000000000000000000000000001", "-2", "-10", "-1.5", "9", "10", "9" * 50]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for a, b, below in pairs.select("a", "b", result_checks.less(F.col("a"), F.col("b"))).collect():
        assert below == (Decimal(a) < Decimal(b)), (a, b)


def test_masked_log(spark, base):
    want = {}
    for r in model.distinct_messages(base) + model.distinct_messages(base, "admin_messages"):
        fields = model.decode(r["value"])
        if fields is not None and r["topic"] in REGISTRY:
            want[r["topic"], r["offset"]] = {c: t for c, t in fields.items() if c in REGISTRY[r["topic"]].names}
    got = log_jobs.masked_change_log(spark, base, b"made up for this test").collect()
    assert len(got) == len(want)
    stand_ins = {}
    for r in got:
        fields, personal = want[r.topic, r.offset], masking.PERSONAL.get(r.topic, [])
        assert r.kept == {c: t for c, t in fields.items() if c not in personal}
        assert r.masked.keys() == fields.keys() & set(personal)
        for name, text in r.masked.items():
            if fields[name]:
                assert text not in ("", None, fields[name]) and stand_ins.setdefault(fields[name], text) == text
            else:
                assert text == fields[name]
    assert stand_ins and len(set(stand_ins.values())) == len(stand_ins)


def _near(a, b):
    """At most one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b)


def test_same_people(spark):
    # Names and dates are made up for this test.
    names = ["Ana Díaz", "ana  diaz ", "Ana Dias", "Anna Dias", "Anna Diass", "Ann Diass", "Bo", "B", "bob", "Rob", "", None, " ", "Zoë", "Zo", "oZ",
             "abcd", "bacd", "x" * 3000, "x" * 2999 + "y"]
    dates = ["1980-02-03", "03/02/1980 10:00", "1980-02-031", "1980-02-30", "01/01/1900", "", None, "1981-02-03T00:00"]
    rows = [(f"{n}/{d}", name, date) for n, name in enumerate(names) for d, date in enumerate(dates)]
    df = spark.createDataFrame(rows, "registration string, PatientName string, DOB string")
    born = {r.registration: r.born for r in df.select("registration", birth_date(F.col("DOB")).alias("born")).collect()}
    assert [str(born[f"0/{d}"]) for d in range(len(dates))] == ["1980-02-03", "1980-02-03", "None", "None", "None", "None", "None", "1981-02-03"]
    person = {r[0]: r[0] for r in rows}
    told = [(r, plain_name(name)) for r, name, _ in rows if born[r] and name and plain_name(name)]
    for _ in names:
        for a, x in told:
            for b, y in told:
                if born[a] == born[b] and _near(x, y):
                    person[a] = person[b] = min(person[a], person[b])
    got = same_people(df).collect()
    assert len(got) == len(rows) and dict(map(tuple, got)) == person
    assert same_people(df.limit(0)).isEmpty()

"""Gains, drift, customer history, current versions and inferred types on small rows built here."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tabstudy.operators import metrics
from tabstudy.operators.drift import drift_report
from tabstudy.operators.history import known_before
from tabstudy.plans.records import newest_versions
from tabstudy.sources import exports


def test_gains_share_ties_evenly(spark):
    scored = spark.createDataFrame([(0.9, 0), (0.5, 1), (0.5, 0)], "probability double, label int")
    rows = metrics.gains(scored, parts=3)
    assert [r[:3] for r in rows] == [(1, 1, 0.0), (2, 2, 0.5), (3, 3, 1.0)]
    assert rows[-1][3:] == (1.0, 1.0)
    flat = metrics.gains(spark.createDataFrame([(0.2, i % 2) for i in range(20)], "probability double, label int"))
    assert all(abs(r[4] - 1) < 1e-9 for r in flat)
    assert metrics.gains(scored.limit(0))[0] == (1, 0, 0.0, None, None)
    assert metrics.gains(scored.where("label = 0"))[0][3:] == (None, None)


def test_drift_of_equal_shifted_and_missing_rows(spark):
    schema = "kind string, size int"
    known = spark.createDataFrame([("a", 1), ("b", 2), (" A", 3), (None, None)], schema)
    same = {r["column_name"]: r for r in drift_report(known, known, ["kind"], ["size"]).collect()}
    assert all(r["distance"] == 0 and r["new_share"] == 0 and r["lead_nulls"] == 1 for r in same.values())
    fresh = spark.createDataFrame([("c", 9), ("a", 2)], schema)
    moved = {r["column_name"]: r for r in drift_report(known, fresh, ["kind"], ["size"]).collect()}
    assert abs(moved["kind"]["distance"] - 0.5) < 1e-9 and moved["kind"]["new_share"] == 0.5
    assert abs(moved["size"]["distance"] - 0.5) < 1e-9 and moved["size"]["new_share"] == 0.5
    none = drift_report(known, fresh.limit(0), ["kind"], ["size"]).collect()
    assert all(r["distance"] is None and r["new_share"] is None and r["lead_nulls"] == 0 for r in none)


def test_history_matches_a_plain_loop(spark):
    # Few customers, records with several times, equal instants, early loads and missing customers.
    rng, start = random.Random(3), datetime(2024, 1, 1)
    rows = []
    for _ in range(300):
        at = start + timedelta(hours=6 * rng.randint(0, 40))
        rows.append((rng.choice([1, 1, 1, 2, None]), rng.randint(1, 60), at, at + timedelta(hours=6 * rng.randint(-2, 8)), rng.random() < 0.4))
    df = spark.createDataFrame(rows, "customer long, record long, at timestamp, loaded timestamp, yes boolean")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in known_before(df, "customer", "record", "at", "loaded", F.col("yes")).collect()}
    assert len(got) == len({(r, c, t) for c, r, t, _, _ in rows})
    for (record, customer, at), found in got.items():
        known = [x for x in rows if customer is not None and x[0] == customer and x[1] != record and x[2] < at and x[3] < at]
        want = (len({x[1] for x in known}), len({x[1] for x in known if x[4]}), max((x[2] for x in known), default=None))
        assert found == want


def test_newest_version_of_loaded_and_exported_records(spark):
    typed = {c: "string" for c in exports.COLUMNS} | {"record_id": "long", "balance": "int"}
    empty = [F.lit(None).cast(t).alias(c) for c, t in typed.items() if c not in ("record_id", "balance")]
    loaded = spark.createDataFrame([(1, 5, 10), (1, 6, 20), (1, 6, None), (2, 1, 7)], "record_id long, loaded_at int, balance int").select("*", *empty)
    lines = [(2, "b/z", 9, 1), (3, "b/a", 9, 1), (3, "a/b", 1, 2), (3, "a/b", 2, 3), (4, "a/c", 1, 4), (4, "b/c", 1, 5)]
    exported = spark.createDataFrame(lines, "record_id long, file_name string, line_no int, balance int").select("*", *empty)
    got = {r["record_id"]: (r["source"], r["balance"]) for r in newest_versions(loaded, exported).collect()}
    assert got == {1: ("contacts", 20), 2: ("contacts", 7), 3: ("exports", 3), 4: ("exports", 5)}


def test_types_by_each_files_own_header(spark):
    texts = ["  ", "id,when,note,big,part,none\r", '1,2024-01-31 10:00:00,"a,b",3000000000,1.5e3,', "id,when,note,big,part,none", "+2, 2024-02-01 10:00:00 ,7,5,2", "x,2024-02-30 10:00:00,8,,3,,9"]
    lines = [("f", i, t) for i, t in enumerate(texts)] + [("g", 1, "only,header")]
    got = exports.infer_types(spark.createDataFrame(lines, "file_name string, line_no int, line string")).orderBy("file_name", "position").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, "id", "string", 3, 2, 0, 1),
        (2, "when", "string", 3, 2, 0, 1),
        (3, "note", "string", 3, 2, 0, 1),
        (4, "big", "bigint", 3, 2, 1, 0),
        (5, "part", "double", 3, 2, 0, 0),
        (6, "none", "string", 3, 2, 3, 0),
        (1, "only", "string", 0, 0, 0, 0),
        (2, "header", "string", 0, 0, 0, 0),
    ]

"""Fences from daily summaries, and intervals from redrawn test sets."""

import datetime
import random

import numpy as np
from pyspark.sql import functions as F
from tabstudy.operators.summaries import add_days, span_fences
from tabstudy.plans.cleaning import rolling_outlier_fences

SUMMARIES = "rows bigint, column_name string, sketch binary, day date"


def near(values, q, p):
    """Whether q is one of the values, at a rank within 1 % of that asked for."""
    values = np.sort(values)
    want, slack = np.ceil(p * len(values)), 0.01 * len(values)
    first, last = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
    return last >= first and first - slack <= want <= last + slack


def test_any_span_comes_from_its_days_alone(spark, scratch):
    rng, start = random.Random(1), datetime.datetime(2024, 1, 1, 23, 30)
    rows = [(start + datetime.timedelta(days=rng.randrange(50)), int(rng.paretovariate(1) * 10), None if rng.random() < 0.5 else 3) for _ in range(30_000)]
    df = spark.createDataFrame([*rows, (None, 1, 1)], "loaded_at timestamp, v int, w int")
    path = f"{scratch}/summaries"
    # The last ten days arrive later, and one day comes again.
    split = start + datetime.timedelta(days=40)
    add_days(df.where(F.col("loaded_at") < split), "loaded_at", ["v", "w"], path)
    before = spark.read.schema(SUMMARIES).parquet(path).count()
    add_days(df.where((F.col("loaded_at") >= split) | (F.to_date("loaded_at") == "2024-01-03")), "loaded_at", ["v", "w"], path)
    summaries = spark.read.schema(SUMMARIES).parquet(path)
    assert (before, summaries.count()) == (80, 100)
    day = lambda n: (start + datetime.timedelta(days=n)).date()
    spans = [("all", day(0), day(60)), ("one", day(7), day(7)), ("some", day(5), day(44)), ("none", day(90), day(99))]
    got = {(r["name"], r["column_name"]): r for r in span_fences(summaries, spark.createDataFrame(spans, "name string, first date, last date")).collect()}
    assert len(got) == 6
    for name, first, last in spans[:3]:
        held = [r for r in rows if first <= r[0].date() <= last]
        r = got[name, "v"]
        assert r["rows"] == len(held) == got[name, "w"]["rows"]
        assert near([x[1] for x in held], r["q1"], 0.25) and near([x[1] for x in held], r["q3"], 0.75)
        assert r["upper_bound"] == r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert got[name, "w"]["q1"] == 3


def test_rolling_fences_of_the_contacts(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{tables}/bank_contacts.parquet").where("balance >= 0").select("loaded_at", "balance", "duration", "campaign").toPandas()
    month = rows["loaded_at"].dt.to_period("M")
    got = rolling_outlier_fences(spark, tables, scratch).collect()
    assert len(got) == 3 * month.nunique()
    for r in got:
        this = np.datetime64(r["month"], "M").astype(int)
        held = rows[(month.astype("int64") <= this) & (month.astype("int64") > this - 12)]
        assert r["rows"] == len(held)
        values = held[r["column_name"]].dropna()
        assert near(values, r["q1"], 0.25) and near(values, r["q3"], 0.75)

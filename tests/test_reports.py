"""Laws of the jobs that have no SQL statement, on the small tables."""

import math

import pytest
from pyspark.sql import functions as F

from tabstudy.plans import cleaning, exports, modeling, sampling


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_approx_quartiles_within_rank_error(spark, tables):
    base = spark.read.parquet(f"{tables}/bank_contacts.parquet").where("balance >= 0")
    got = {r["column_name"]: (r["q1"], r["q3"]) for r in cleaning.approx_quartiles(spark, tables).collect()}
    for c in ("balance", "duration", "campaign"):
        values = sorted(r[0] for r in base.select(c).collect() if r[0] is not None)
        n = len(values)
        for p, q in zip((0.25, 0.75), got[c]):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            target = math.ceil(p * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_encoded_test_rows_follow_the_slots(spark, tables):
    slots = modeling.feature_slots(spark, tables).orderBy("slot").collect()
    rows = modeling.encode_training_features(spark, tables).collect()
    test = sampling.train_test_split(spark, tables).where("split = 'test'")
    assert len(rows) == test.count()
    blocks = {}
    for s in slots:
        if s["category"] is not None:
            blocks.setdefault(s["column_name"], []).append(s["slot"])
    for r in rows[:200]:
        assert len(r["features"]) == len(slots)
        for members in blocks.values():
            assert sum(r["features"][i] for i in members) in (0.0, 1.0)


def test_union_keeps_every_row(spark, tables):
    union = exports.union_contacts_and_exports(spark, tables)
    contacts = spark.read.parquet(f"{tables}/bank_contacts.parquet").count()
    ingested = exports.ingest_contact_exports(spark, tables).count()
    counts = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    assert counts == {"contacts": contacts, "exports": ingested}


def test_leads_scored_once_each(spark, tables):
    leads = spark.read.parquet(f"{tables}/fresh_leads.parquet")
    scored = modeling.score_fresh_leads(spark, tables)
    assert scored.count() == leads.count() == scored.select("lead_id").distinct().count()
    incomplete = leads.where("balance is null or duration is null or campaign is null").count()
    assert scored.where("probability is null").count() == incomplete
    per_drive = modeling.lead_scores_by_drive(spark, tables).agg(F.sum("leads")).first()[0]
    known = leads.join(spark.read.parquet(f"{tables}/drives.parquet"), "drive_id", "left_semi").count()
    assert per_drive == known


def test_calibration_bands_cover_the_test_rows(spark, tables):
    bands = modeling.calibration_by_band(spark, tables).collect()
    test = sampling.train_test_split(spark, tables).where("split = 'test'").count()
    assert sum(r["rows"] for r in bands) == test
    assert all(r["low"] <= r["mean_probability"] <= r["high"] for r in bands)

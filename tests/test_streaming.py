"""Streams over a folder of several files, stopped and restarted part-way."""

import os

from pyspark.sql import functions as F

from tabstudy.operators import records
from tabstudy.plans import streams
from tabstudy.plans.context import study
from tabstudy.plans.records import apply_contact_fixes, current_contacts
from tabstudy.sources import exports
from tabstudy.streaming import jobs


def _split_into_files(df, folder, parts):
    """Write df as `parts` files, one per slice of rows, in order."""
    for i in range(parts):
        df.where(F.pmod(F.col("__n"), F.lit(parts)) == i).drop("__n").coalesce(1).write.parquet(f"{folder}/part{i}")
        name = [f for f in os.listdir(f"{folder}/part{i}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/part{i}/{name}", f"{folder}/rows_{i:03d}.parquet")


def _numbered(df):
    return df.withColumn("__n", F.monotonically_increasing_id())


def test_class_counts_survive_a_restart(spark, data_dir, scratch):
    contacts = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    _split_into_files(_numbered(contacts), f"{scratch}/src", 4)
    out = f"{scratch}/out"
    # First run reads two files, the second resumes from the checkpoint.
    jobs.class_counts(jobs.file_stream(spark, f"{scratch}/src", "rows_00[01].parquet", contacts.schema, 1), "y", out)
    jobs.class_counts(jobs.file_stream(spark, f"{scratch}/src", "rows_00[01].parquet", contacts.schema, 1), "y", out)
    jobs.class_counts(jobs.file_stream(spark, f"{scratch}/src", "rows_*.parquet", contacts.schema, 1), "y", out)
    got = {r["label_text"]: r["rows"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert sum(got.values()) == contacts.count()


def test_export_stream_equals_batch_ingest(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/export_lines.parquet")
    _split_into_files(_numbered(lines), f"{scratch}/src", 3)
    out = f"{scratch}/out"
    for pattern in ("rows_000.parquet", "rows_*.parquet", "rows_*.parquet"):
        jobs.ingest_exports(jobs.file_stream(spark, f"{scratch}/src", pattern, lines.schema, 1), out)
    streamed = spark.read.parquet(f"{out}/contacts").drop("batch_id")
    batch = exports.valid_rows(exports.parse_lines(lines))
    assert streamed.count() == batch.count()
    assert streamed.select("file_name", "line_no").distinct().count() == batch.count()


def test_fix_stream_equals_batch_merge(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    contacts = spark.read.parquet(f"{tables}/bank_contacts.parquet")
    fixes = spark.read.parquet(f"{tables}/contact_fixes.parquet")
    current = records.current_records(contacts, "record_id", "loaded_at")
    _split_into_files(_numbered(fixes), f"{scratch}/src", 3)
    out = f"{scratch}/out"
    for _ in range(2):
        jobs.apply_fixes_stream(
            jobs.file_stream(spark, f"{scratch}/src", "rows_*.parquet", fixes.schema, 1), current, "record_id", out
        )
    streamed = jobs.read_fixed(spark, out, "record_id", fixes.schema)
    batch = records.apply_fixes(current, fixes)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_incremental_load_keeps_latest_version(spark, data_dir, scratch):
    contacts = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    _split_into_files(_numbered(contacts), f"{scratch}/src", 3)
    out = f"{scratch}/out"
    jobs.load_current(jobs.file_stream(spark, f"{scratch}/src", "rows_*.parquet", contacts.schema, 1), "record_id", "loaded_at", out)
    got = jobs.read_current(spark, out, "record_id", "loaded_at", contacts.schema)
    assert got.count() == contacts.select("record_id").distinct().count()
    latest = contacts.groupBy("record_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert got.select("record_id", "loaded_at").exceptAll(latest).count() == 0


def test_stream_outlier_counts_equal_batch_flags(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    s = study(spark, tables)
    contacts = spark.read.parquet(f"{tables}/bank_contacts.parquet")
    _split_into_files(_numbered(contacts), f"{scratch}/src", 2)
    out = f"{scratch}/out"
    jobs.outlier_flags(jobs.file_stream(spark, f"{scratch}/src", "rows_*.parquet", contacts.schema, 1), s.fences(), "record_id", "balance", out)
    got = {r["column_name"]: (r["rows"], r["flagged_rows"]) for r in jobs.outlier_totals(spark, out).collect()}
    from tabstudy.operators.outliers import flag_outliers

    flagged = flag_outliers(s.base(), s.fences())
    for c in ("balance", "duration", "campaign"):
        assert got[c] == (flagged.count(), flagged.where(f"{c}_out = 1").count())


def test_scores_are_written_once_across_restarts(spark, data_dir, scratch):
    from tabstudy.operators.features import CategoryEncoder
    from tabstudy.operators.models import fit

    contacts = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    train = contacts.where("balance is not null and duration is not null").withColumn(
        "label", F.when(F.col("duration") > 300, 1.0).otherwise(0.0)
    )
    enc = CategoryEncoder.fit(train, ["marital", "contact"], ["balance", "duration", "campaign"])
    model = fit(train, enc, "logistic")
    _split_into_files(_numbered(contacts), f"{scratch}/src", 3)
    out = f"{scratch}/out"
    for pattern in ("rows_000.parquet", "rows_*.parquet", "rows_*.parquet"):
        jobs.score_rows(jobs.file_stream(spark, f"{scratch}/src", pattern, contacts.schema, 1), model, ["record_id", "loaded_at"], out)
    scores = spark.read.parquet(f"{out}/scores")
    assert scores.count() == contacts.count()
    nulls = scores.where("probability is null").count()
    assert nulls == contacts.where("balance is null or duration is null").count()


def test_a_replayed_batch_neither_loses_nor_doubles_records(spark, data_dir, scratch):
    tables, run = f"{data_dir}/sf0.001", f"{scratch}/run"
    want = {
        "load": current_contacts(spark, tables),
        "fixes": apply_contact_fixes(spark, tables, f"{scratch}/batch"),
    }
    for name, job in (("load", streams.load_contacts_incremental), ("fixes", streams.stream_apply_fixes)):
        job(spark, tables, f"{run}_{name}")
        # A stop after the tables were written, before the batch was noted as done.
        for note in ("0", ".0.crc"):
            os.remove(f"{run}_{name}/checkpoint/commits/{note}")
        got = job(spark, tables, f"{run}_{name}")
        assert got.count() == want[name].count()
        assert got.select("record_id", "loaded_at").exceptAll(want[name].select("record_id", "loaded_at")).count() == 0
        assert got.select("record_id").distinct().count() == got.count()


def test_null_audit_survives_a_restart(spark, data_dir, scratch):
    contacts = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    _split_into_files(_numbered(contacts), f"{scratch}/src", 3)
    out = f"{scratch}/out"
    jobs.null_audit(jobs.file_stream(spark, f"{scratch}/src", "rows_000.parquet", contacts.schema, 1), out)
    jobs.null_audit(jobs.file_stream(spark, f"{scratch}/src", "rows_*.parquet", contacts.schema, 1), out)
    got = {r["column_name"]: (r["null_count"], r["rows"]) for r in spark.read.parquet(f"{out}/audit").collect()}
    n = contacts.count()
    for c in contacts.columns:
        assert got[c] == (contacts.where(F.col(c).isNull()).count(), n)

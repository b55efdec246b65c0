"""Streaming jobs over the tables folder, each run until the source is drained.

Each job streams one table's files from the tables folder, writes below a run
folder (tables plus the stream's checkpoint) and returns the final table.  The
run folder is a new one unless ``run_folder`` names it; started again on the same
folder, a job resumes from its checkpoint.  A micro-batch reads at most ``max_files``
new files, by default all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.operators.models import FittedModel
from tabstudy.plans.cleaning import CLEAN_ROWS_CTE
from tabstudy.plans.context import study
from tabstudy.plans.profiling import CONTACT_COLUMNS
from tabstudy.plans.records import current_contacts
from tabstudy.session import is_folder, run_dir, table_path
from tabstudy.sources import exports, tables
from tabstudy.streaming import jobs


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table's files as a stream: all in its folder, or the one file with its name."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return jobs.file_stream(spark, path, "*", schema, max_files)
    return jobs.file_stream(spark, tables_dir, f"{name}.parquet", schema)


def stream_ingest_exports(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Export lines parsed as they arrive; valid rows out, invalid lines quarantined."""
    out = run_folder or run_dir(spark, "stream_export_ingest")
    jobs.ingest_exports(_stream(spark, tables_dir, tables.EXPORT_LINES), out)
    return spark.read.parquet(f"{out}/contacts").select("file_name", "line_no", *exports.COLUMNS)


def stream_class_counts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Running counts of yes, no and other targets over the contact stream."""
    out = run_folder or run_dir(spark, "stream_class_counts")
    jobs.class_counts(_stream(spark, tables_dir, tables.CONTACTS), "y", out)
    return spark.read.parquet(f"{out}/counts")


def stream_null_audit(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Running null counts per column, and rows read, over the contact stream."""
    out = run_folder or run_dir(spark, "stream_null_audit")
    jobs.null_audit(_stream(spark, tables_dir, tables.CONTACTS), out)
    return spark.read.parquet(f"{out}/audit")


def stream_outlier_flags(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Arriving contacts flagged against fences fitted beforehand on the batch table."""
    s = study(spark, tables_dir)
    fences = s.fences()
    out = run_folder or run_dir(spark, "stream_outlier_flags")
    jobs.outlier_flags(_stream(spark, tables_dir, tables.CONTACTS), fences, s.spec.key, s.spec.nonnegative, out)
    return jobs.outlier_totals(spark, out)


def stream_score_contacts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Every arriving contact scored by the stored regression and its encoders."""
    stored = study(spark, tables_dir).model("logistic").path
    model = FittedModel.load(spark, stored)
    out = run_folder or run_dir(spark, "stream_scores")
    jobs.score_rows(_stream(spark, tables_dir, tables.CONTACTS), model, ["record_id", "loaded_at"], out)
    return spark.read.parquet(f"{out}/scores")


def load_contacts_incremental(spark: SparkSession, tables_dir: str, run_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current records per record_id, upserted from the contact stream."""
    out = run_folder or run_dir(spark, "stream_current_contacts")
    rows = _stream(spark, tables_dir, tables.CONTACTS, max_files)
    jobs.load_current(rows, "record_id", "loaded_at", out)
    return jobs.read_current(spark, out, "record_id", "loaded_at", rows.schema)


def stream_drive_progress(spark: SparkSession, tables_dir: str, run_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Contacts and subscriptions per drive and day, kept up to date over the contact stream."""
    out = run_folder or run_dir(spark, "stream_drive_progress")
    jobs.drive_progress(_stream(spark, tables_dir, tables.CONTACTS, max_files), out)
    return jobs.read_progress(spark, out).drop("labelled")


def stream_drive_alarms(spark: SparkSession, tables_dir: str, run_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per drive and day, whether the yes rate has fallen to half of the drive's own past."""
    out = run_folder or run_dir(spark, "stream_drive_alarms")
    jobs.drive_alarms(_stream(spark, tables_dir, tables.CONTACTS, max_files), out)
    return jobs.read_alarms(spark, out)


def stream_lead_follow_up(spark: SparkSession, tables_dir: str, run_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per lead the calls to its customer in its drive within 30 days, the first one, and whether they subscribed."""
    out = run_folder or run_dir(spark, "stream_lead_follow_up")
    leads, contacts = (_stream(spark, tables_dir, name, max_files) for name in (tables.FRESH_LEADS, tables.CONTACTS))
    jobs.lead_follow_up(leads, contacts, out)
    return jobs.read_follow_ups(spark, out)


def stream_apply_fixes(spark: SparkSession, tables_dir: str, run_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """The correction feed merged into the current records as it arrives."""
    out = run_folder or run_dir(spark, "stream_contact_fixes")
    fixes = _stream(spark, tables_dir, tables.CONTACT_FIXES, max_files)
    jobs.apply_fixes_stream(fixes, current_contacts(spark, tables_dir), "record_id", out)
    return jobs.read_fixed(spark, out, "record_id", fixes.schema)


# -- the same results in SQL (DuckDB) -------------------------------------------
# Once the stream is drained its tables equal these batch results.

STREAM_CLASS_COUNTS_SQL = r"""
SELECT CASE lower(regexp_replace(y, '^[\t\n\x0b\f\r\p{Z}]+|[\t\n\x0b\f\r\p{Z}]+$', '', 'g'))
         WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no' ELSE 'other' END AS label_text,
  count(*) AS rows
FROM bank_contacts GROUP BY 1
"""

STREAM_DRIVE_PROGRESS_SQL = r"""
WITH labelled AS (
  SELECT *, CASE lower(regexp_replace(y, '^[\t\n\x0b\f\r\p{Z}]+|[\t\n\x0b\f\r\p{Z}]+$', '', 'g'))
    WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
  FROM bank_contacts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id
    ORDER BY loaded_at DESC, contacted_at DESC, drive_id DESC, label DESC NULLS LAST) AS version
  FROM labelled)
SELECT drive_id, CAST(contacted_at AS DATE) AS call_date, count(*) AS contacts, count(*) FILTER (WHERE label = 1) AS yes_count
FROM ranked WHERE version = 1 GROUP BY 1, 2
"""

STREAM_LEAD_FOLLOW_UP_SQL = r"""
SELECT l.lead_id, count(DISTINCT c.record_id) AS contacts, min(c.contacted_at) AS first_contacted_at,
  coalesce(bool_or(lower(regexp_replace(c.y, '^[\t\n\x0b\f\r\p{Z}]+|[\t\n\x0b\f\r\p{Z}]+$', '', 'g')) = 'yes'), false) AS subscribed
FROM fresh_leads l LEFT JOIN bank_contacts c ON c.customer_id = l.customer_id AND c.drive_id = l.drive_id
  AND c.contacted_at >= l.created_at AND c.contacted_at <= l.created_at + INTERVAL 720 HOUR
GROUP BY l.lead_id
"""

STREAM_NULL_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS null_count, count(*) AS rows FROM bank_contacts"
    for n, _ in CONTACT_COLUMNS
)

STREAM_OUTLIER_FLAGS_SQL = CLEAN_ROWS_CTE + """
SELECT 'balance' AS column_name, count(*) AS rows, CAST(sum(balance_out) AS BIGINT) AS flagged_rows FROM flags
UNION ALL SELECT 'duration', count(*), CAST(sum(duration_out) AS BIGINT) FROM flags
UNION ALL SELECT 'campaign', count(*), CAST(sum(campaign_out) AS BIGINT) FROM flags
"""

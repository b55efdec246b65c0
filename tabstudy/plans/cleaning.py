"""Cleaning jobs: balance filter, quartiles, IQR fences, outlier flags and removal.

Each job is a function of ``(spark, tables_dir)`` that returns a DataFrame.
The order is the study's: rows with a negative or missing balance go first,
the quartiles and fences are fitted on what remains, and every row with a
value outside its fences (or missing) is removed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.labels import binary_label
from tabstudy.functions.text import normalize_text
from tabstudy.operators import outliers, profiling
from tabstudy.operators.quantiles import approx_quantiles as _approx
from tabstudy.operators.quantiles import exact_quantiles as _exact
from tabstudy.operators.quantiles import quantile_frame
from tabstudy.operators.summaries import add_days, span_fences
from tabstudy.plans.context import study
from tabstudy.session import run_dir
from tabstudy.sources import tables

QUARTILES = [0.25, 0.75]


def nonnegative_balance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with balance >= 0, unchanged; negative and null balances go."""
    return study(spark, tables_dir).base()


def exact_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact discrete q1 and q3 of each outlier column over the base rows."""
    s = study(spark, tables_dir)
    cols = list(s.spec.outlier_columns)
    return quantile_frame(spark, _exact(s.base(), cols, QUARTILES), cols, ["q1", "q3"])


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """q1 and q3 within a rank error of 1% of the rows, from one sketch pass."""
    s = study(spark, tables_dir)
    cols = list(s.spec.outlier_columns)
    return quantile_frame(spark, _approx(s.base(), cols, QUARTILES, 0.01), cols, ["q1", "q3"])


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """q1, q3, iqr and the fences q1 - 1.5 iqr and q3 + 1.5 iqr per column."""
    return study(spark, tables_dir).fences().to_frame(spark)


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base row: the key, the fenced values, one flag each and their sum."""
    s = study(spark, tables_dir)
    cols = list(s.spec.outlier_columns)
    flagged = outliers.flag_outliers(s.base().select(s.spec.key, *cols), s.fences())
    return flagged.select(s.spec.key, *cols, *[c + "_out" for c in cols], "outliers")


def drop_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with no outlier flag, all columns unchanged."""
    s = study(spark, tables_dir)
    return outliers.drop_outliers(s.base(), s.fences())


def outlier_row_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after outlier removal and the share lost, to 4 places."""
    s = study(spark, tables_dir)
    return outliers.row_loss(s.base(), s.fences())


def keep_model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows projected to the eight model columns, in the study's order."""
    s = study(spark, tables_dir)
    return outliers.drop_outliers(s.base(), s.fences()).select(*s.spec.model_columns)


def clean_contacts_for_modeling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table: record key and model columns of rows inside all fences.

    Written once to the shared folder; the fences and the row loss are kept
    with it (see :func:`iqr_fences` and :func:`outlier_row_loss`).
    """
    return study(spark, tables_dir).clean()


def clean_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per normalised target value (null its own group), largest first."""
    s = study(spark, tables_dir)
    counts = s.clean().groupBy(normalize_text(s.spec.target).alias(s.spec.target)).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.orderBy(F.col("count").desc(), F.col(s.spec.target).asc_nulls_last())


def describe_clean_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the fenced columns after cleaning."""
    s = study(spark, tables_dir)
    return profiling.describe(s.clean(), list(s.spec.outlier_columns))


def outlier_share_by_drive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive: base rows, rows with any outlier flag, their share, and the name.

    Flags use the table-wide fences.  Rows are aggregated per drive before the
    join, so a drive holding a large share of rows costs one partial count per
    task, and the join sees one row per drive on each side.
    """
    s = study(spark, tables_dir)
    flagged = outliers.flag_outliers(s.base().select("drive_id", *s.spec.outlier_columns), s.fences())
    per_drive = flagged.groupBy("drive_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("outliers") > 0).alias("flagged_rows")
    )
    names = tables.drives(spark, tables_dir).select("drive_id", "drive_name")
    return per_drive.join(names, "drive_id", "left").select(
        "drive_id",
        "drive_name",
        "rows",
        "flagged_rows",
        (F.col("flagged_rows") / F.col("rows")).alias("flagged_share"),
    )


def rolling_outlier_fences(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Fences of each month's last twelve months by load day, from daily summaries kept below ``run_folder``."""
    s = study(spark, tables_dir)
    path = f"{run_folder or run_dir(spark, 'load_day_summaries')}/summaries"
    add_days(s.base(), "loaded_at", list(s.spec.outlier_columns), path)
    summaries = spark.read.schema("rows bigint, column_name string, sketch binary, day date").parquet(path)
    month = F.trunc("day", "month")
    months = summaries.select(month.alias("month")).distinct()
    spans = months.select("month", F.add_months("month", -11).alias("first"), F.last_day("month").alias("last"))
    return span_fences(summaries, spans)


def drive_outcome_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive in the drives table: clean labelled contacts, yes count and rate."""
    s = study(spark, tables_dir)
    spec = s.spec
    # The clean table keeps only the model columns; the same clean rows, with
    # their drive_id, come from the clean predicate on the base rows.
    clean = outliers.drop_outliers(s.base(), s.fences())
    labelled = clean.select(
        "drive_id", binary_label(spec.target, spec.positive, spec.negative).alias("label")
    ).where(F.col("label").isNotNull())
    per_drive = labelled.groupBy("drive_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("label") == 1).alias("yes_count")
    )
    d = tables.drives(spark, tables_dir).select("drive_id", "drive_name", "channel")
    out = d.join(per_drive, "drive_id", "left")
    n = F.coalesce(F.col("contacts"), F.lit(0))
    return out.select(
        "drive_id",
        "drive_name",
        "channel",
        n.alias("contacts"),
        F.coalesce(F.col("yes_count"), F.lit(0)).alias("yes_count"),
        F.try_divide(F.col("yes_count").cast("double"), F.col("contacts")).alias("yes_rate"),
    )


# -- the same results in SQL (DuckDB) -------------------------------------------
# The same results stated in SQL over a view per table, for tests.

# Normalised text: trimmed of white space, non-breaking spaces included, lower case.
NORMALIZED_Y_SQL = r"lower(regexp_replace(y, '^[\t\n\x0b\f\r\p{Z}]+|[\t\n\x0b\f\r\p{Z}]+$', '', 'g'))"

# Base rows, exact discrete quartiles, fences and clean rows, as CTEs.
CLEAN_ROWS_CTE = """
WITH base AS (SELECT * FROM bank_contacts WHERE balance >= 0),
q AS (
  SELECT quantile_disc(balance, 0.25) AS b1, quantile_disc(balance, 0.75) AS b3,
         quantile_disc(duration, 0.25) AS d1, quantile_disc(duration, 0.75) AS d3,
         quantile_disc(campaign, 0.25) AS c1, quantile_disc(campaign, 0.75) AS c3
  FROM base),
f AS (
  SELECT b1 - 1.5 * (b3 - b1) AS blo, b3 + 1.5 * (b3 - b1) AS bhi,
         d1 - 1.5 * (d3 - d1) AS dlo, d3 + 1.5 * (d3 - d1) AS dhi,
         c1 - 1.5 * (c3 - c1) AS clo, c3 + 1.5 * (c3 - c1) AS chi
  FROM q),
flags AS (
  SELECT base.*,
    CASE WHEN balance BETWEEN blo AND bhi THEN 0 ELSE 1 END AS balance_out,
    CASE WHEN duration BETWEEN dlo AND dhi THEN 0 ELSE 1 END AS duration_out,
    CASE WHEN campaign BETWEEN clo AND chi THEN 0 ELSE 1 END AS campaign_out
  FROM base, f),
clean AS (
  SELECT * EXCLUDE (balance_out, duration_out, campaign_out) FROM flags
  WHERE balance_out + duration_out + campaign_out = 0)
"""

NONNEGATIVE_BALANCE_SQL = "SELECT * FROM bank_contacts WHERE balance >= 0"

EXACT_QUARTILES_SQL = CLEAN_ROWS_CTE + """
SELECT 'balance' AS column_name, CAST(b1 AS DOUBLE) AS q1, CAST(b3 AS DOUBLE) AS q3 FROM q
UNION ALL SELECT 'duration', CAST(d1 AS DOUBLE), CAST(d3 AS DOUBLE) FROM q
UNION ALL SELECT 'campaign', CAST(c1 AS DOUBLE), CAST(c3 AS DOUBLE) FROM q
"""

IQR_FENCES_SQL = CLEAN_ROWS_CTE + """
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (
  SELECT 'balance' AS column_name, CAST(b1 AS DOUBLE) AS q1, CAST(b3 AS DOUBLE) AS q3 FROM q
  UNION ALL SELECT 'duration', CAST(d1 AS DOUBLE), CAST(d3 AS DOUBLE) FROM q
  UNION ALL SELECT 'campaign', CAST(c1 AS DOUBLE), CAST(c3 AS DOUBLE) FROM q)
"""

FLAG_OUTLIERS_SQL = CLEAN_ROWS_CTE + """
SELECT record_id, balance, duration, campaign,
  CAST(balance_out AS INTEGER) AS balance_out, CAST(duration_out AS INTEGER) AS duration_out,
  CAST(campaign_out AS INTEGER) AS campaign_out,
  CAST(balance_out + duration_out + campaign_out AS INTEGER) AS outliers
FROM flags
"""

DROP_OUTLIERS_SQL = CLEAN_ROWS_CTE + "SELECT * FROM clean"

OUTLIER_ROW_LOSS_SQL = CLEAN_ROWS_CTE + """
SELECT before, after,
  CASE WHEN before > 0 THEN round_even(CAST(before - after AS DOUBLE) / before, 4) END AS loss
FROM (SELECT (SELECT count(*) FROM base) AS before, (SELECT count(*) FROM clean) AS after)
"""

KEEP_MODEL_COLUMNS_SQL = CLEAN_ROWS_CTE + """
SELECT marital, education, housing, balance, contact, duration, campaign, y FROM clean
"""

CLEAN_CONTACTS_SQL = CLEAN_ROWS_CTE + """
SELECT record_id, marital, education, housing, balance, contact, duration, campaign, y FROM clean
"""

CLEAN_CLASS_COUNTS_SQL = CLEAN_ROWS_CTE + f"""
SELECT {NORMALIZED_Y_SQL} AS y, count(*) AS count FROM clean GROUP BY 1
"""

DESCRIBE_CLEAN_COLUMNS_SQL = CLEAN_ROWS_CTE + """
SELECT 'balance' AS column_name, count(balance) AS non_null, avg(balance) AS mean, stddev_samp(balance) AS stddev,
  CAST(min(balance) AS DOUBLE) AS min, CAST(max(balance) AS DOUBLE) AS max FROM clean
UNION ALL SELECT 'duration', count(duration), avg(duration), stddev_samp(duration),
  CAST(min(duration) AS DOUBLE), CAST(max(duration) AS DOUBLE) FROM clean
UNION ALL SELECT 'campaign', count(campaign), avg(campaign), stddev_samp(campaign),
  CAST(min(campaign) AS DOUBLE), CAST(max(campaign) AS DOUBLE) FROM clean
"""

OUTLIER_SHARE_BY_DRIVE_SQL = CLEAN_ROWS_CTE + """
SELECT p.drive_id, d.drive_name, p.rows, p.flagged_rows, CAST(p.flagged_rows AS DOUBLE) / p.rows AS flagged_share
FROM (
  SELECT drive_id, count(*) AS rows,
    count(*) FILTER (WHERE balance_out + duration_out + campaign_out > 0) AS flagged_rows
  FROM flags GROUP BY drive_id) p
LEFT JOIN drives d ON d.drive_id = p.drive_id
"""

DRIVE_OUTCOME_PROFILE_SQL = CLEAN_ROWS_CTE + f"""
, labelled AS (
  SELECT drive_id, CASE {NORMALIZED_Y_SQL} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM clean)
SELECT d.drive_id, d.drive_name, d.channel,
  coalesce(p.contacts, 0) AS contacts, coalesce(p.yes_count, 0) AS yes_count,
  CASE WHEN p.contacts > 0 THEN CAST(p.yes_count AS DOUBLE) / p.contacts END AS yes_rate
FROM drives d
LEFT JOIN (
  SELECT drive_id, count(*) AS contacts, count(*) FILTER (WHERE label = 1) AS yes_count
  FROM labelled WHERE label IS NOT NULL GROUP BY drive_id) p
ON p.drive_id = d.drive_id
"""


def outlier_share_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupation as stored: base rows, rows with any outlier flag and their share.

    Uses the table-wide fences, to show whether they cut some customer groups
    much harder than others.
    """
    s = study(spark, tables_dir)
    flagged = outliers.flag_outliers(s.base().select("job", *s.spec.outlier_columns), s.fences())
    per_job = flagged.groupBy("job").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("outliers") > 0).alias("flagged_rows")
    )
    return per_job.select("job", "rows", "flagged_rows", (F.col("flagged_rows") / F.col("rows")).alias("flagged_share"))


OUTLIER_SHARE_BY_JOB_SQL = CLEAN_ROWS_CTE + """
SELECT job, count(*) AS rows,
  count(*) FILTER (WHERE balance_out + duration_out + campaign_out > 0) AS flagged_rows,
  CAST(count(*) FILTER (WHERE balance_out + duration_out + campaign_out > 0) AS DOUBLE) / count(*) AS flagged_share
FROM flags GROUP BY job
"""


def drive_window_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive in the drives table: contacts, and contacts called outside the drive's dates.

    A contact breaches when its call time is before the drive's start or after
    its end (an open-ended drive has no end).  Contacts are joined to their
    drive (one row per drive) and counted per drive; drive ids absent from the
    drives table are left out.
    """
    d = tables.drives(spark, tables_dir).select("drive_id", "drive_name", "starts_at", "ends_at")
    contacts = tables.contacts(spark, tables_dir).select("drive_id", "contacted_at")
    joined = contacts.join(d.select("drive_id", "starts_at", "ends_at"), "drive_id")
    outside = (F.col("contacted_at") < F.col("starts_at")) | (
        F.col("ends_at").isNotNull() & (F.col("contacted_at") > F.col("ends_at"))
    )
    per_drive = joined.groupBy("drive_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(outside).alias("outside_window")
    )
    return d.join(per_drive, "drive_id", "left").select(
        "drive_id",
        "drive_name",
        F.coalesce("contacts", F.lit(0)).alias("contacts"),
        F.coalesce("outside_window", F.lit(0)).alias("outside_window"),
        F.try_divide(F.col("outside_window").cast("double"), F.col("contacts")).alias("outside_share"),
    )


DRIVE_WINDOW_BREACHES_SQL = """
SELECT d.drive_id, d.drive_name, coalesce(p.contacts, 0) AS contacts, coalesce(p.outside_window, 0) AS outside_window,
  CASE WHEN p.contacts > 0 THEN CAST(p.outside_window AS DOUBLE) / p.contacts END AS outside_share
FROM drives d
LEFT JOIN (
  SELECT c.drive_id, count(*) AS contacts,
    count(*) FILTER (WHERE c.contacted_at < w.starts_at OR (w.ends_at IS NOT NULL AND c.contacted_at > w.ends_at)) AS outside_window
  FROM bank_contacts c JOIN drives w ON w.drive_id = c.drive_id
  GROUP BY c.drive_id) p ON p.drive_id = d.drive_id
"""

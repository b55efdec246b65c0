"""Record jobs: current records per key and the correction feed, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.labels import binary_label
from tabstudy.functions.text import normalize_text
from tabstudy.operators import records
from tabstudy.operators.groups import unusual_groups
from tabstudy.operators.history import efforts_until, known_before, record_spans
from tabstudy.plans.exports import ingest_contact_exports
from tabstudy.session import run_dir
from tabstudy.sources import exports, tables


def current_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record_id the version with the greatest loaded_at."""
    return records.current_records(tables.contacts(spark, tables_dir), "record_id", "loaded_at")


def apply_contact_fixes(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Current records after the correction feed; written back with a reject table.

    The merged records and the fixes naming unknown records are written below
    ``run_folder``, by default a new one; running again replaces them.
    """
    current = current_contacts(spark, tables_dir)
    fixes = tables.contact_fixes(spark, tables_dir)
    out = run_folder or run_dir(spark, "contact_fixes")
    records.apply_fixes(current, fixes).write.mode("overwrite").parquet(f"{out}/contacts")
    records.unknown_fixes(current, fixes).write.mode("overwrite").parquet(f"{out}/rejected_fixes")
    return spark.read.parquet(f"{out}/contacts")


def newest_versions(contacts: DataFrame, exported: DataFrame) -> DataFrame:
    """source and the 19 export fields: one version of each record that was loaded or exported.

    Loaded contacts come before exports, and among them the latest load.  Of exports,
    the file with the greatest name wins, then the last line.  What is still equal is
    decided by the fields from left to right, so the order of rows never matters.
    """
    loaded = contacts.select(F.lit("contacts").alias("source"), "loaded_at", *exports.COLUMNS)
    lines = exported.select(
        F.lit("exports").alias("source"), F.substring_index("file_name", "/", -1).alias("name"), "file_name", "line_no", *exports.COLUMNS
    )
    rows = loaded.unionByName(lines, allowMissingColumns=True)
    first = (F.col("source") == "contacts").alias("loaded")
    # What the key or another field says already is not shuffled with each version.
    version = F.struct(first, "loaded_at", "name", "file_name", "line_no", *(c for c in exports.COLUMNS if c != "record_id"))
    newest = rows.groupBy("record_id").agg(F.max(version).alias("v"))
    source = F.when(F.col("v.loaded"), "contacts").otherwise("exports").alias("source")
    return newest.select(source, *("record_id" if c == "record_id" else f"v.{c}" for c in exports.COLUMNS))


def build_current_contacts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """One table of current records from loaded contacts, branch exports and the correction feed.

    Written below ``run_folder``, by default a new one, with the quarantined
    export lines and the fixes that name unknown records; running again replaces them.
    """
    out = run_folder or run_dir(spark, "current_contacts")
    exported = ingest_contact_exports(spark, tables_dir, out)
    newest_versions(tables.contacts(spark, tables_dir), exported).write.mode("overwrite").parquet(f"{out}/versions")
    versions, fixes = spark.read.parquet(f"{out}/versions"), tables.contact_fixes(spark, tables_dir)
    records.apply_fixes(versions, fixes).write.mode("overwrite").parquet(f"{out}/contacts")
    records.unknown_fixes(versions, fixes).write.mode("overwrite").parquet(f"{out}/rejected_fixes")
    return spark.read.parquet(f"{out}/contacts")


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact with what was known of its customer when the call was made."""
    yes = binary_label("y", "yes", "no") == 1
    return known_before(tables.contacts(spark, tables_dir), "customer_id", "record_id", "contacted_at", "loaded_at", yes)


def contact_history(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Every state of each contact record with its time, written below ``run_folder``; ``history.as_of`` reads any instant."""
    out = f"{run_folder or run_dir(spark, 'contact_history')}/history"
    record_spans(tables.contacts(spark, tables_dir), tables.contact_fixes(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def calls_until_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many calls it takes until a customer subscribes, counting those who haven't yet as not decided."""
    calls = F.greatest(F.coalesce("campaign", F.lit(1)), F.lit(1))
    yes = F.coalesce(binary_label("y", "yes", "no") == 1, F.lit(False))
    return efforts_until(build_current_contacts(spark, tables_dir), "customer_id", ["contacted_at", "record_id"], calls, yes)


TRAITS = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "poutcome"]


def unusual_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of current contacts whose yes rate differs from that of every broader group beyond chance."""
    label = binary_label("y", "yes", "no")
    labelled = build_current_contacts(spark, tables_dir).where(label.isNotNull())
    return unusual_groups(labelled.select(*(normalize_text(t).alias(t) for t in TRAITS), label.alias("label")), TRAITS, F.col("label") == 1)


# The same result in SQL (DuckDB), by joining every contact with the rows known to it.
CUSTOMER_HISTORY_FEATURES_SQL = r"""
SELECT c.record_id, c.customer_id, c.contacted_at,
  count(DISTINCT k.record_id) AS prior_contacts,
  count(DISTINCT k.record_id) FILTER (
    WHERE lower(regexp_replace(k.y, '^[\t\n\x0b\f\r\p{Z}]+|[\t\n\x0b\f\r\p{Z}]+$', '', 'g')) = 'yes') AS prior_yes,
  max(k.contacted_at) AS last_contacted_at
FROM (SELECT DISTINCT record_id, customer_id, contacted_at FROM bank_contacts) c
LEFT JOIN bank_contacts k ON k.customer_id = c.customer_id AND k.record_id <> c.record_id
  AND k.contacted_at < c.contacted_at AND k.loaded_at < c.contacted_at
GROUP BY c.record_id, c.customer_id, c.contacted_at
"""

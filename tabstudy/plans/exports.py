"""Export jobs: ingest branch CSV exports, report rejects, combine with contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.session import run_dir
from tabstudy.sources import exports, tables


def ingest_contact_exports(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Typed contact rows of every valid export line; invalid lines are quarantined.

    Both go to one table, partitioned by source file, so a rerun on the same
    files and the same ``run_folder`` replaces rather than adds.  Returns the
    contacts; ``exports.read_quarantine`` gives the rejected lines.
    """
    out = f"{run_folder or run_dir(spark, 'export_ingest')}/lines"
    parsed = exports.parse_lines(tables.export_lines(spark, tables_dir))
    exports.write_ingest(parsed, out)
    return exports.read_ingested(spark, out)


def export_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines and their files, per reason."""
    parsed = exports.parse_lines(tables.export_lines(spark, tables_dir))
    return exports.quarantine_report(exports.rejected_lines(parsed))


def infer_export_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each export file's columns load as by its own header, so that faulty files stand out."""
    return exports.infer_types(tables.export_lines(spark, tables_dir))


def union_contacts_and_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All loaded contacts, then all parsed export rows, on the 19 shared columns."""
    contacts = tables.contacts(spark, tables_dir).select(
        F.lit("contacts").alias("source"), *exports.COLUMNS
    )
    parsed = exports.valid_rows(exports.parse_lines(tables.export_lines(spark, tables_dir)))
    return contacts.unionByName(parsed.select(F.lit("exports").alias("source"), *exports.COLUMNS))

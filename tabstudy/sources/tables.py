"""Readers for the study's Parquet tables.

Each reader returns a lazy DataFrame; Catalyst prunes the columns and pushes
the filters that later steps add down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.session import read_table

CONTACTS = "bank_contacts"
DRIVES = "drives"
EXPORT_LINES = "export_lines"
CONTACT_FIXES = "contact_fixes"
FRESH_LEADS = "fresh_leads"


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call outcomes as loaded: one row per delivered record, repeats included."""
    return read_table(spark, tables_dir, CONTACTS)


def drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DRIVES)


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def contact_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CONTACT_FIXES)


def fresh_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRESH_LEADS)

"""Branch CSV exports: parse text lines into typed contact rows, or quarantine them.

Branches send comma-separated files with a fixed header.  The lines arrive as
rows (file_name, line_no, line) and are parsed under a declared schema, never
by type inference:

* one trailing carriage return is removed; blank lines and header lines are
  skipped;
* fields split on commas outside double quotes; a quoted field may hold
  commas and loses its quotes; ordinary spaces (not non-breaking ones) are
  trimmed around fields; an empty field is null;
* a line is valid when it has exactly 19 fields, its three ids are present
  64-bit integers, its other number fields are null or 32-bit integers, and
  its call time is a real ``yyyy-MM-dd HH:mm:ss`` UTC time.

Each invalid line gets the first reason that applies: ``field_count``,
``missing_key``, ``bad_number``, ``bad_timestamp``.  Parsing is column
expressions only, so it runs the same on a batch and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The header every export file starts with, and so the field order.
HEADER = (
    "record_id,customer_id,drive_id,contacted_at,age,job,marital,education,default,"
    "balance,housing,loan,contact,duration,campaign,pdays,previous,poutcome,y"
)
FIELDS = HEADER.split(",")
# Output names: `default` is a SQL keyword and becomes in_default.
COLUMNS = ["in_default" if f == "default" else f for f in FIELDS]
KEYS = ["record_id", "customer_id", "drive_id"]
INTS = ["age", "balance", "duration", "campaign", "pdays", "previous"]
TIMESTAMP = "contacted_at"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Stands in for a comma inside quotes while a line is split on commas.
_HELD_COMMA = "\u0001"
_INTEGER = r"^[+-]?[0-9]+$"

# Reasons, in the order they are tested.
REASONS = ["field_count", "missing_key", "bad_number", "bad_timestamp"]


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, in linear time.

    Splitting on the quote character leaves the quoted parts at odd
    positions; their commas are held back, the line is joined again and then
    split on the remaining commas.
    """
    pieces = F.split(line, '"', -1)
    held = F.transform(
        pieces, lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(","), F.lit(_HELD_COMMA))).otherwise(s)
    )
    return F.split(F.array_join(held, '"'), ",", -1)


def _clean_field(raw: Column) -> Column:
    """Trim ordinary spaces, drop enclosing quotes, restore held commas; empty is null."""
    unquoted = F.regexp_replace(F.trim(raw, F.lit(" ")), r'^"(.*)"$', "$1")
    return F.replace(F.nullif(unquoted, F.lit("")), F.lit(_HELD_COMMA), F.lit(","))


def _integer(text: Column, kind: str) -> Column:
    """The number when text is an integer that fits the type, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def _utc_time(text: Column) -> Column:
    pattern_ok = text.rlike(TIME_PATTERN)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(pattern_ok, parsed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """All non-skipped lines with typed fields, a reason (null when valid) and the line.

    Columns: file_name, line_no, line, reason, then the 19 typed fields.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    kept = lines.select("file_name", "line_no", text.alias("line")).where(
        (F.trim(F.col("line")) != "") & (F.col("line") != F.lit(HEADER))
    )
    fields = F.transform(split_fields(F.col("line")), _clean_field)
    # The field array comes out of a one-row generator, so it is computed once
    # per line: later expressions and pushed-down filters read the array
    # instead of splitting the line again for every field they use.
    split = kept.select("file_name", "line_no", "line", F.explode(F.array(fields)).alias("__parts"))
    staged = split.select(
        "file_name",
        "line_no",
        "line",
        F.size("__parts").alias("__n"),
        *[F.get(F.col("__parts"), i).alias(c) for i, c in enumerate(COLUMNS)],
    )

    typed = {c: F.col(c) for c in COLUMNS}
    for c in KEYS:
        typed[c] = _integer(F.col(c), "bigint")
    for c in INTS:
        typed[c] = _integer(F.col(c), "int")
    typed[TIMESTAMP] = _utc_time(F.col(TIMESTAMP))

    missing_key = F.lit(False)
    for c in [*KEYS, TIMESTAMP]:
        missing_key = missing_key | F.col(c).isNull()
    bad_number = F.lit(False)
    for c in KEYS:
        bad_number = bad_number | typed[c].isNull()
    for c in INTS:
        bad_number = bad_number | (F.col(c).isNotNull() & typed[c].isNull())
    bad_time = typed[TIMESTAMP].isNull()
    reason = (
        F.when(F.col("__n") != len(COLUMNS), F.lit("field_count"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_time, F.lit("bad_timestamp"))
    )
    return staged.select(
        "file_name", "line_no", "line", reason.alias("reason"), *[typed[c].alias(c) for c in COLUMNS]
    )


# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_types(lines: DataFrame) -> DataFrame:
    """Per file and column of its own header: the type its values load as, and how many don't fit.

    Columns: file_name, position from 1, column_name, data_type, rows,
    ragged_rows, null_count and text_values (values that are neither number nor
    time).  A file's first line that isn't blank is its header, wherever it is repeated.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    kept = lines.select("file_name", "line_no", text.alias("line")).where(F.trim(F.col("line")) != "")
    heads = kept.groupBy("file_name").agg(F.min_by("line", "line_no").alias("head"))
    split = lambda c: F.transform(split_fields(F.col(c)), _clean_field)
    heads = heads.select("file_name", "head", split("head").alias("names"))
    # One-row generators, so that a line is split once.
    parts = kept.select("file_name", "line", F.explode(F.array(split("line"))).alias("parts")).join(heads, "file_name")
    cells = parts.select(
        "file_name",
        (F.col("line") != F.col("head")).alias("counts"),
        (F.size("parts") != F.size("names")).alias("ragged"),
        "parts",
        F.posexplode("names").alias("i", "column_name"),
    ).select("file_name", "counts", "ragged", "i", "column_name", F.get("parts", F.col("i")).alias("value"))
    value = F.col("value")
    fits = {
        "int": _integer(value, "int").isNotNull(),
        "bigint": _integer(value, "bigint").isNotNull(),
        "double": value.rlike(_DECIMAL),
        "timestamp": _utc_time(value).isNotNull(),
    }
    here = F.col("counts") & value.isNotNull()
    found = cells.groupBy("file_name", "i", "column_name").agg(
        F.count_if("counts").alias("rows"),
        F.count_if(F.col("counts") & F.col("ragged")).alias("ragged_rows"),
        F.count_if(F.col("counts") & value.isNull()).alias("null_count"),
        F.count_if(here).alias("values"),
        F.count_if(here & ~fits["double"] & ~fits["timestamp"]).alias("text_values"),
        *(F.count_if(here & fit).alias(f"n_{kind}") for kind, fit in fits.items()),
    )
    all_fit = [F.when((F.col("values") > 0) & (F.col(f"n_{kind}") == F.col("values")), F.lit(kind)) for kind in fits]
    return found.select(
        "file_name",
        (F.col("i") + 1).alias("position"),
        "column_name",
        F.coalesce(*all_fit, F.lit("string")).alias("data_type"),
        "rows",
        "ragged_rows",
        "null_count",
        "text_values",
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """file_name, line_no and the 19 typed fields of the valid lines."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no, line and reason of the invalid lines."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def write_ingest(parsed: DataFrame, path: str) -> None:
    """Write valid and rejected lines as one table, one partition per source file.

    Partitions are overwritten per file, so ingesting the same files again
    replaces their rows instead of adding copies, and a corrected file leaves no
    old rejects behind.
    """
    parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def _ingested(spark: SparkSession, path: str) -> DataFrame:
    # Declared, as Spark would take a file name of digits for a number.
    types = dict.fromkeys(KEYS, "bigint") | dict.fromkeys(INTS, "int") | {TIMESTAMP: "timestamp"}
    fields = ", ".join(f"{c} {types.get(c, 'string')}" for c in COLUMNS)
    return spark.read.schema(f"file_name string, line_no int, line string, reason string, {fields}").parquet(path)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested contacts with their columns in header order."""
    return valid_rows(_ingested(spark, path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of an ingest, each with its reason."""
    return rejected_lines(_ingested(spark, path))


def quarantine_report(rejected: DataFrame) -> DataFrame:
    """Per reason: rejected lines and the distinct files they come from."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files")
    )

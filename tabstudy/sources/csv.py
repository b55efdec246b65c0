"""CSV files with a header row, with inferred types or under a declared schema.

Type inference reads the data twice and guesses differently as files change, so
a regular feed is better read under a schema, such as that of the contact exports
stated here; the header must then have the schema's names.  Malformed rows become nulls (Spark's permissive mode); use the export
parser in :mod:`tabstudy.sources.exports` when bad lines must be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The contact-export columns, in header order, with their types.
CONTACT_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("drive_id", T.LongType()),
        T.StructField("contacted_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("default", T.StringType()),
        T.StructField("balance", T.IntegerType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
        T.StructField("contact", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("previous", T.IntegerType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("y", T.StringType()),
    ]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Comma-separated files with a header, quoted fields allowed; times are UTC, `default` becomes in_default.

    Without a schema, columns are named by the header and their types inferred.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
    )
    reader = reader.schema(schema).option("enforceSchema", False) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.withColumnRenamed("default", "in_default") if "default" in df.columns else df

"""Outlier fences of any span of load days, from small summaries of each day.

A summary is a row count and a quantile sketch per day and column.  Sketches merge, so
a span's quartiles come from its days' summaries without reading the rows again, and a
new day adds its own summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.dates import utc_day

#: Size of a sketch.  Ranks are off by less than 0.5 % of the values, also after merging.
SKETCH_SIZE = 1000
IQR_FACTOR = 1.5


def add_days(rows: DataFrame, loaded: str, columns: list[str], path: str) -> None:
    """Write the summaries of the load days in ``rows``; those of other days stay as they are.

    A day's rows are given together: its summaries replace earlier ones of that day.
    Columns hold whole numbers; rows without a load time belong to no day.
    """
    sketches = [F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), F.lit(SKETCH_SIZE)).alias(c) for c in columns]
    days = rows.where(F.col(loaded).isNotNull()).groupBy(utc_day(loaded).alias("day")).agg(F.count("*").alias("rows"), *sketches)
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in columns)))
    summaries = days.select("day", "rows", each.alias("s")).select("day", "rows", "s.*")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def span_fences(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Quartiles and fences per span and column: ``spans`` with column_name, rows, q1, q3, lower_bound and upper_bound.

    Spans have the days ``first`` to ``last``, both included, and may overlap.  A
    span without any summary is left out; a column without values has null fences.
    """
    keys = [c for c in spans.columns if c not in ("first", "last")]
    days = spans.select(*keys, F.explode(F.sequence("first", "last")).alias("day"))
    merged = days.join(summaries, "day").groupBy(*keys, "column_name").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quartile = lambda p: F.when(F.kll_sketch_get_n_bigint("sketch") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))).cast("double")
    found = merged.select(*keys, "column_name", "rows", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = IQR_FACTOR * (F.col("q3") - F.col("q1"))
    return found.withColumns({"lower_bound": F.col("q1") - reach, "upper_bound": F.col("q3") + reach})

"""How far new rows have moved from the rows a model was trained on, column by column."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.text import normalize_text
from tabstudy.operators.metrics import running_below, score_counts


def drift_report(known: DataFrame, fresh: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """column_name, distance, new_share and lead_nulls.

    ``distance`` is half the summed difference of category shares for text, null
    being a category, and the greatest difference between the cumulative shares
    for numbers.  ``new_share`` is the share of fresh rows with a category or
    beyond a bound that the known rows don't have.  Both are null when either
    side has nothing to compare.  ``lead_nulls`` counts fresh rows without a value.
    """
    columns = [*categorical, *numeric]
    both = known.select(*columns, F.lit(1).alias("is_known")).unionByName(fresh.select(*columns, F.lit(0).alias("is_known")))
    rows = _text_drift(both, categorical) | {c: _number_drift(both, c) for c in numeric}
    return known.sparkSession.createDataFrame(
        [(c, *rows.get(c, (None, None, 0))) for c in columns], "column_name string, distance double, new_share double, lead_nulls bigint"
    )


def _text_drift(both: DataFrame, columns: list[str]) -> dict[str, tuple]:
    if not columns:
        return {}
    sizes = {r["is_known"]: r["count"] for r in both.groupBy("is_known").count().collect()}
    old, new = sizes.get(1, 0), sizes.get(0, 0)
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), normalize_text(c).alias("category")) for c in columns)))
    counts = both.select("is_known", pairs.alias("p")).groupBy("p.name", "p.category").agg(F.sum("is_known").alias("old"), F.sum(1 - F.col("is_known")).alias("new"))
    share = lambda c, n: F.col(c) / F.lit(float(max(n, 1)))
    found = counts.groupBy("name").agg(
        (F.sum(F.abs(share("old", old) - share("new", new))) / 2).alias("distance"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen"),
        F.sum(F.when(F.col("category").isNull(), F.col("new")).otherwise(0)).alias("nulls"),
    )
    known = old > 0 and new > 0
    return {r["name"]: (r["distance"] if known else None, r["unseen"] / new if known else None, r["nulls"]) for r in found.collect()}


def _number_drift(both: DataFrame, column: str) -> tuple:
    counts = score_counts(both, column, "is_known").where(~F.isnan("score")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nulls = both.where(F.col(column).isNull() & (F.col("is_known") == 0)).count()
        seen = F.when(F.col("pos") > 0, F.col("score"))
        t = counts.agg(F.sum("pos").alias("old"), F.sum("neg").alias("new"), F.min(seen).alias("low"), F.max(seen).alias("high")).first()
        if not t["old"] or not t["new"]:
            return None, None, nulls
        gap = (F.col("pos_below") + F.col("pos")) / t["old"] - (F.col("neg_below") + F.col("neg")) / t["new"]
        distance = running_below(counts).agg(F.max(F.abs(gap)).alias("d")).first()["d"]
        beyond = counts.where((F.col("score") < t["low"]) | (F.col("score") > t["high"])).agg(F.sum("neg").alias("n")).first()["n"]
        return distance, (beyond or 0) / t["new"], nulls
    finally:
        counts.unpersist()

"""Groups of rows, described by any combination of traits, with an unusual share of positives."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _chi_square(n: Column, yes: Column, rows: Column, rows_yes: Column) -> Column:
    """Pearson's statistic of being in a group of ``rows`` against being positive, among ``n``; 0 where either doesn't vary."""
    gap = rows_yes * n - rows * yes
    spread = rows * (n - rows) * yes * (n - yes)
    return F.when(spread > 0, n * gap * gap / spread).otherwise(0.0)


def unusual_groups(rows: DataFrame, traits: list[str], positive: Column, least_share: float = 0.01, error: float = 0.05) -> DataFrame:
    """The traits (null: any value), rows, yes_count, yes_rate and chi_square of every unusual group.

    A group is a set of conditions "trait = value" that at least ``least_share`` of the rows
    meet; null meets none.  Its positives are compared with those of each broader group that
    has one condition fewer, and the smallest statistic counts.  It must be beyond chance at
    ``error``, divided by the number of groups.

    Rows are first counted per combination of all traits, so the number of rows no longer
    matters to what follows, only the number of combinations.
    """
    combined = rows.groupBy(*traits).agg(F.count("*").alias("n"), F.count_if(positive).alias("yes"))
    total = combined.agg(F.sum("n").alias("n"), F.sum("yes").alias("yes")).first()
    all_rows, all_yes = total["n"] or 0, total["yes"] or 0
    named = [F.col(t).isNotNull() for t in traits]
    cube = combined.cube(*traits).agg(F.sum("n").alias("n"), F.sum("yes").alias("yes"), F.grouping_id().alias("left_out"))
    # A null in a trait that isn't left out is a missing value.
    bit = lambda i: F.col("left_out").bitwiseAND(1 << (len(traits) - 1 - i)) != 0
    whole = F.lit(True)
    for i, present in enumerate(named):
        whole = whole & (bit(i) | present)
    groups = cube.where(whole & (F.col("n") >= least_share * all_rows) & (F.col("n") > 0)).drop("left_out").persist()
    try:
        tests = groups.count() - 1
        if tests < 1:
            return groups.limit(0).select(*traits, F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("yes_count"), F.lit(0.0).alias("yes_rate"), F.lit(0.0).alias("chi_square"))
        limit = NormalDist().inv_cdf(error / tests / 2) ** 2
        name = lambda skip: F.to_json(F.struct(*(F.col(t) for i, t in enumerate(traits) if i != skip)))
        own = groups.select("*", F.explode(F.array(*(F.when(F.col(t).isNotNull(), name(i)) for i, t in enumerate(traits)))).alias("parent"))
        broader = groups.select(name(None).alias("parent"), F.col("n").cast("double").alias("pn"), F.col("yes").cast("double").alias("pyes"))
        compared = own.where("parent is not null").join(broader, "parent")
        chi = _chi_square(F.col("pn"), F.col("pyes"), F.col("n").cast("double"), F.col("yes").cast("double"))
        found = compared.groupBy(*traits, "n", "yes").agg(F.min(chi).alias("chi_square")).where(F.col("chi_square") >= limit)
        result = found.select(*traits, F.col("n").alias("rows"), F.col("yes").alias("yes_count"), (F.col("yes") / F.col("n")).alias("yes_rate"), "chi_square")
        return rows.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        groups.unpersist()

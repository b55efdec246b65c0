"""Class balance, replication, oversampling, repeatable splits and folds.

Oversampling is deterministic: a class with n rows is repeated
``floor(m / n)`` times, m being the largest class, so the largest class stays
as it is.  Replication is a generator inside the scan's generated code
(``explode(array_repeat(...))``); the factors come from one small aggregate
(one row per class) held on the driver.

Splits and folds hash the record key with a seed text, so all copies of a
record stay on one side and in one fold, independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.hashing import hash_bucket


def split_side(df: DataFrame, side: str, col: str = "split") -> DataFrame:
    return df.where(F.col(col) == side)


def assign_split(df: DataFrame, key: str, seed: str, train_share: float = 0.7) -> DataFrame:
    """Append split = train when the key's hash mod 10000 is below the share."""
    cut = int(round(train_share * 10000))
    side = F.when(hash_bucket(key, seed, 10000) < cut, F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


def split(
    df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Train and test parts, about `weights` of the rows.

    With a key the split hashes it, so it is repeatable, independent of
    partitioning, and keeps every copy of a record on one side.  Without one
    it falls back to Spark's seeded random split, which depends on how the
    rows are partitioned.
    """
    share = weights[0] / (weights[0] + weights[1])
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    tagged = assign_split(df, key, f"{seed}:", share)
    return split_side(tagged, "train").drop("split"), split_side(tagged, "test").drop("split")


def assign_folds(df: DataFrame, key: str, seed: str, folds: int = 5, col: str = "fold") -> DataFrame:
    """Append the key's fold, 0 to folds - 1."""
    return df.withColumn(col, hash_bucket(key, seed, folds).cast("int"))


def replicate(df: DataFrame, times: int | Column) -> DataFrame:
    """Every row exactly `times` times; 0 gives no rows, 1 the input."""
    t = F.lit(int(times)) if isinstance(times, int) else times
    marker = "__copy"
    return df.withColumn(marker, F.explode(F.array_repeat(F.lit(0), t))).drop(marker)


def class_sizes(df: DataFrame, label: str) -> dict:
    """{label value: rows}; one small aggregate, one row per class."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def class_factors(sizes: dict) -> dict:
    """floor(largest / size) per non-null class; the largest class gets 1."""
    known = {k: v for k, v in sizes.items() if k is not None and v > 0}
    if not known:
        return {}
    m = max(known.values())
    return {k: m // v for k, v in known.items()}


def factor_column(label: str, factors: dict) -> Column:
    """The replication factor of each row's class; null labels pass once."""
    expr = None
    for k, f in factors.items():
        cond = F.col(label) == F.lit(k)
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return F.lit(1) if expr is None else expr.otherwise(F.lit(1))


def oversample(df: DataFrame, label: str, sizes: dict | None = None) -> DataFrame:
    """Repeat each class floor(largest / size) times; not random."""
    factors = class_factors(sizes if sizes is not None else class_sizes(df, label))
    return replicate(df, factor_column(label, factors))


def imbalance_ratio(df: DataFrame, label: str = "label") -> DataFrame:
    """majority/minority label and rows, and ratio = floor(majority / minority).

    For a 0/1 label; a tie makes 0 the majority.  ratio is null when a class
    has no rows.
    """
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    zero_major = F.col("n0") >= F.col("n1")
    maj_rows = F.when(zero_major, F.col("n0")).otherwise(F.col("n1"))
    min_rows = F.when(zero_major, F.col("n1")).otherwise(F.col("n0"))
    return counts.select(
        F.when(zero_major, 0).otherwise(1).cast("int").alias("majority_label"),
        maj_rows.alias("majority_rows"),
        F.when(zero_major, 1).otherwise(0).cast("int").alias("minority_label"),
        min_rows.alias("minority_rows"),
        F.when(min_rows > 0, F.floor(maj_rows / min_rows)).cast("bigint").alias("ratio"),
    )


def majority_accuracy(df: DataFrame, by: str, label: str = "label") -> DataFrame:
    """Per group: rows, majority_label (ties to 0) and its share of the rows."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    major = F.when(F.col("n0") >= F.col("n1"), 0).otherwise(1)
    best = F.greatest("n0", "n1")
    return agg.select(
        by,
        "rows",
        F.when(F.col("rows") > 0, major).cast("int").alias("majority_label"),
        F.try_divide(best.cast("double"), F.col("rows")).alias("accuracy"),
    )

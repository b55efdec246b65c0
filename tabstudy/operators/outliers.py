"""Interquartile-range fences, outlier flags and outlier removal.

Fences are fitted once, as a small value held on the driver (two numbers per
column), and then applied as literal bounds.  Literal bounds keep the flags
inside generated code and let the clean-row predicate reach the Parquet scan,
where row groups outside the fences are skipped.  Fitting is separate from
applying, so a caller can fit on training rows only and apply anywhere,
including to a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.operators.quantiles import approx_quantiles, exact_quantiles


@dataclass(frozen=True)
class Fence:
    column: str
    q1: float | None
    q3: float | None
    k: float = 1.5

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None or self.q3 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.iqr is None else self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.iqr is None else self.q3 + self.k * self.iqr


@dataclass(frozen=True)
class Fences:
    fences: tuple[Fence, ...]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fences]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """column_name, q1, q3, iqr, lower_bound, upper_bound."""
        schema = T.StructType(
            [T.StructField("column_name", T.StringType(), False)]
            + [T.StructField(n, T.DoubleType()) for n in ("q1", "q3", "iqr", "lower_bound", "upper_bound")]
        )
        rows = [(f.column, f.q1, f.q3, f.iqr, f.lower, f.upper) for f in self.fences]
        return spark.createDataFrame(rows, schema)


def fit_fences(df: DataFrame, cols: list[str], k: float = 1.5, relative_error: float = 0.0) -> Fences:
    """Fences ``q1 - k*iqr`` and ``q3 + k*iqr`` per column.

    relative_error 0 uses exact discrete quartiles; a positive value uses one
    cheap sketch pass with that rank error.
    """
    probs = [0.25, 0.75]
    if relative_error > 0:
        q = approx_quantiles(df, cols, probs, relative_error)
    else:
        q = exact_quantiles(df, cols, probs)
    return Fences(tuple(Fence(c, q[c][0], q[c][1], k) for c in cols))


def keep_range(df: DataFrame, col: str, low: float | None = None, high: float | None = None) -> DataFrame:
    """Rows whose value lies in [low, high]; a missing bound is open, null values go.

    A plain range comparison, so Spark pushes it into the Parquet scan.
    """
    cond = F.col(col).isNotNull()
    if low is not None:
        cond = cond & (F.col(col) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(col) <= F.lit(high))
    return df.where(cond)


def _lit(v: float | None) -> Column:
    return F.lit(v).cast("double")


def outlier_flag(fence: Fence) -> Column:
    """0 inside the fences, ends included; 1 otherwise, and for null values or bounds."""
    inside = F.col(fence.column).between(_lit(fence.lower), _lit(fence.upper))
    return F.when(inside, F.lit(0)).otherwise(F.lit(1))


def flag_outliers(df: DataFrame, fences: Fences, suffix: str = "_out", score: str = "outliers") -> DataFrame:
    """Append one 0/1 flag per fenced column and their sum as the outlier score."""
    flags = {f.column + suffix: outlier_flag(f) for f in fences.fences}
    flagged = df.withColumns(flags)
    total = sum((F.col(c) for c in flags), F.lit(0))
    return flagged.withColumn(score, total.cast("int"))


def within_fences(fences: Fences) -> Column:
    """True when every fenced value is non-null and inside its fences.

    A plain conjunction of range comparisons, so Spark pushes it to the scan.
    """
    cond = F.lit(True)
    for f in fences.fences:
        if f.lower is None or f.upper is None:
            return F.lit(False)
        c = F.col(f.column)
        cond = cond & c.isNotNull() & (c >= _lit(f.lower)) & (c <= _lit(f.upper))
    return cond


def drop_outliers(df: DataFrame, fences: Fences) -> DataFrame:
    """Keep rows with no outlier flag, in one pass; fences are not refitted."""
    return df.where(within_fences(fences))


def row_loss(df: DataFrame, fences: Fences) -> DataFrame:
    """before, after and loss = (before - after) / before to 4 places, halves to even.

    One scan: both counts come from the same aggregate.  Null loss on no rows.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(within_fences(fences)).alias("after"),
    )
    loss = F.bround(F.try_divide((F.col("before") - F.col("after")).cast("double"), F.col("before")), 4)
    return agg.select("before", "after", loss.alias("loss"))

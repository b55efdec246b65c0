"""Exact and approximate quantiles of several numeric columns.

Exact quantiles are *discrete*: for probability p over the n non-null values of
a column, the answer is the value at rank ``ceil(p * n)`` in ascending order
(rank 1 for p near 0), never an interpolation.  For 1, 2, 3, 4 the first
quartile is 1.

A zero-error sketch would have to hold every value of a column in one buffer.
Instead the exact path reads the columns three times, each in one aggregate:

1. n, and an approximate quantile on each side of every requested p
   (``percentile_approx`` with a fine rank error).  The two approximations
   bracket the exact answer.
2. How many values lie below each bracket.
3. The rows per distinct value inside each bracket.  A running sum over that
   narrow slice finds the value at rank ``ceil(p * n)``.

Only values inside a bracket are ever shuffled and ordered.  If a bracket misses
(the sketch's bound is probabilistic in the merge), its quantile is sought again
with a wider one, so the answer is always exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rank error of the bracketing sketch: 1 / BRACKET_ACCURACY of the rows.
BRACKET_ACCURACY = 100_000


def _numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns as doubles v0, v1, ..., with NaN as null."""
    values = [F.col(c).cast("double") for c in cols]
    return df.select(*(F.when(~F.isnan(v), v).alias(f"v{i}") for i, v in enumerate(values)))


def rank_of(p: float, n: int) -> int:
    """Rank of the discrete p-quantile among n values: ceil(p*n), at least 1."""
    return max(1, math.ceil(Fraction(str(p)) * n))


@dataclass(frozen=True)
class Bracket:
    """The quantile ``prob`` (its place in the list) of column ``col``: the value at ``rank``, between ``low`` and ``high``."""

    col: int
    prob: int
    rank: int
    low: float
    high: float

    @property
    def value(self) -> Column:
        return F.col(f"v{self.col}")


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact discrete quantiles, ``{column: [value per p]}``; None for no values."""
    numbers = _numbers(df, cols)
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    wanted = {i: list(range(len(probs))) for i in range(len(cols))}
    eps = 2.0 / BRACKET_ACCURACY
    while wanted:
        brackets = _brackets(numbers, wanted, probs, eps)
        found = _solve(numbers, brackets)
        wanted = {}
        for b, value in zip(brackets, found):
            if value is None:
                wanted.setdefault(b.col, []).append(b.prob)
            else:
                result[cols[b.col]][b.prob] = value
        eps *= 8
    return result


def _brackets(numbers: DataFrame, wanted: dict[int, list[int]], probs: list[float], eps: float) -> list[Bracket]:
    """Brackets of the wanted quantiles of all columns with values."""
    aggs = []
    for i, places in wanted.items():
        sides = [side for j in places for side in (max(0.0, probs[j] - eps), min(1.0, probs[j] + eps))]
        aggs += [F.count(f"v{i}").alias(f"n{i}"), F.percentile_approx(f"v{i}", sides, BRACKET_ACCURACY).alias(f"q{i}")]
    row = numbers.agg(*aggs).first() if aggs else None
    return [
        Bracket(i, j, rank_of(probs[j], row[f"n{i}"]), row[f"q{i}"][2 * at], row[f"q{i}"][2 * at + 1])
        for i, places in wanted.items()
        if row[f"n{i}"]
        for at, j in enumerate(places)
    ]


def _solve(numbers: DataFrame, brackets: list[Bracket]) -> list[float | None]:
    """The value of each bracket's quantile, None where it lies outside."""
    if not brackets:
        return []
    below = numbers.agg(*(F.count_if(b.value < b.low).alias(f"b{k}") for k, b in enumerate(brackets))).first()
    inside = [b.value.between(b.low, b.high) for b in brackets]
    held = F.array_compact(
        F.array(*(F.when(here, F.struct(F.lit(k).alias("k"), b.value.alias("value"))) for k, (b, here) in enumerate(zip(brackets, inside))))
    )
    counts = (
        numbers.where(reduce(Column.__or__, inside))
        .select(F.explode(held).alias("x"))
        .groupBy("x.k", "x.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = F.element_at(F.array(*(F.lit(b.rank - below[k]).cast("bigint") for k, b in enumerate(brackets))), F.col("k") + 1)
    upto = F.sum("rows").over(Window.partitionBy("k").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    reached = counts.select("k", "value", rank.alias("rank"), upto.alias("upto")).where("rank >= 1 and upto >= rank")
    found = {r["k"]: r["value"] for r in reached.groupBy("k").agg(F.min("value").alias("value")).collect()}
    return [found.get(k) for k in range(len(brackets))]


def approx_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], relative_error: float = 0.01
) -> dict[str, list[float | None]]:
    """Quantiles whose rank is within relative_error * n of the exact one.

    One pass with mergeable sketches, twice as fine as asked so that rounded ranks
    stay within the error; every answer is a value of the column.
    """
    accuracy = max(1, math.ceil(2.0 / relative_error))
    asked = [float(p) for p in probs]
    row = _numbers(df, cols).agg(*(F.percentile_approx(f"v{i}", asked, accuracy).alias(f"q{i}") for i in range(len(cols)))).first()
    return {c: list(row[f"q{i}"] or [None] * len(probs)) for i, c in enumerate(cols)}


def quantile_frame(
    spark: SparkSession, values: dict[str, list[float | None]], cols: list[str], names: list[str]
) -> DataFrame:
    """One row per column with one double column per probability name."""
    schema = T.StructType(
        [T.StructField("column_name", T.StringType(), False)]
        + [T.StructField(n, T.DoubleType(), True) for n in names]
    )
    return spark.createDataFrame([(c, *values[c]) for c in cols], schema)

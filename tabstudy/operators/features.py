"""Category encoders and the assembled feature vector.

Fitting counts each normalised category of the training rows in one
aggregate; the result (one entry per category) is the model, like an MLlib
``StringIndexerModel``.  Categories are numbered from 0 by training rows
descending, ties by category in binary order, null after non-null.

Applying the encoders is pure column expressions: a column with k categories
becomes k - 1 indicator slots (the last index, and any category unseen in
training, sets none), followed by the numeric columns unscaled.  No join and
no Python per row, so encoding stays inside the scan's generated code and
works the same on a batch table and on a stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.functions.text import normalize_text

#: Every category becomes an expression, so columns with more, such as free text, are refused.
MAX_CATEGORIES = 10_000


def by_interval(value: Column, edges: tuple[float, ...], results: list[float]) -> Column:
    """The result of the interval that holds the value; each interval ends with its edge, and the last has none."""

    def pick(low: int, high: int) -> Column:
        if low == high:
            return F.lit(results[low])
        middle = (low + high) // 2
        return F.when(value <= edges[middle], pick(low, middle)).otherwise(pick(middle + 1, high))

    return F.when(value.isNotNull(), pick(0, len(edges)))


@dataclass(frozen=True)
class CategoryEncoder:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    # Per categorical column: (category, training_rows) in index order.
    levels: tuple[tuple[tuple[str | None, int], ...], ...]
    # Per numeric column the only thresholds that a model compares it with, if they are known.
    edges: tuple[tuple[float, ...], ...] | None = None

    @staticmethod
    def fit(
        train: DataFrame, categorical: list[str], numeric: list[str], max_categories: int = MAX_CATEGORIES
    ) -> "CategoryEncoder":
        """The categories of the training rows; a column with more than ``max_categories`` is an error."""
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("written")) for c in categorical]
        )
        counts = (
            train.select(F.explode(pairs).alias("kv"))
            .groupBy("kv.column_name", "kv.written")
            .agg(F.count(F.lit(1)).alias("rows"))
            # Each way of writing a category is normalised once, not in every row.
            .groupBy("column_name", normalize_text("written").alias("category"))
            .agg(F.sum("rows").alias("rows"))
            # With one more than this, some column has too many, which is an error below.
            .limit(max_categories * len(categorical) + 1)
            .collect()
        )
        per_col: dict[str, list[tuple[str | None, int]]] = {c: [] for c in categorical}
        for r in counts:
            per_col[r["column_name"]].append((r["category"], int(r["rows"])))
        for c, found in per_col.items():
            if len(found) > max_categories:
                raise ValueError(f"column {c} has more than {max_categories} categories")
        levels = []
        for c in categorical:
            ordered = sorted(
                per_col[c],
                key=lambda cr: (-cr[1], cr[0] is None, (cr[0] or "").encode("utf-8")),
            )
            levels.append(tuple(ordered))
        return CategoryEncoder(tuple(categorical), tuple(numeric), tuple(levels))

    def without(self, column: str) -> "CategoryEncoder":
        """The same encoders for all columns but one."""
        kept = [(c, lv) for c, lv in zip(self.categorical, self.levels) if c != column]
        edges = self.edges and tuple(e for c, e in zip(self.numeric, self.edges) if c != column)
        return CategoryEncoder(tuple(c for c, _ in kept), tuple(c for c in self.numeric if c != column), tuple(lv for _, lv in kept), edges)

    def with_edges(self, edges: tuple[tuple[float, ...], ...]) -> "CategoryEncoder":
        """The same encoders for a model that compares numbers only with these thresholds."""
        return replace(self, edges=edges)

    # -- reports --------------------------------------------------------------

    def index_frame(self, spark: SparkSession) -> DataFrame:
        """column_name, category, training_rows, index."""
        rows = [
            (c, cat, n, i)
            for c, lv in zip(self.categorical, self.levels)
            for i, (cat, n) in enumerate(lv)
        ]
        return spark.createDataFrame(rows, "column_name string, category string, training_rows bigint, index int")

    def one_hot_frame(self, spark: SparkSession) -> DataFrame:
        """column_name, category, block_size = k - 1, position (null for the last index)."""
        rows = []
        for c, lv in zip(self.categorical, self.levels):
            k = len(lv)
            for i, (cat, _) in enumerate(lv):
                rows.append((c, cat, k - 1, i if i < k - 1 else None))
        return spark.createDataFrame(rows, "column_name string, category string, block_size int, position int")

    def slots(self) -> list[tuple[int, str, str | None]]:
        """(slot, column_name, category) for every slot of the feature vector."""
        out = []
        for c, lv in zip(self.categorical, self.levels):
            for cat, _ in lv[:-1]:
                out.append((len(out), c, cat))
        for c in self.numeric:
            out.append((len(out), c, None))
        return out

    def slot_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.slots(), "slot int, column_name string, category string")

    @property
    def size(self) -> int:
        return sum(max(len(lv) - 1, 0) for lv in self.levels) + len(self.numeric)

    # -- applying ---------------------------------------------------------------

    def _indicators(self, norm: dict[str, Column]) -> list[Column]:
        out = []
        for c, lv in zip(self.categorical, self.levels):
            for cat, _ in lv[:-1]:
                hit = norm[c].isNull() if cat is None else (norm[c] == F.lit(cat))
                out.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def feature_values(self) -> list[Column]:
        """One double expression per slot, in slot order."""
        norm = {c: normalize_text(c) for c in self.categorical}
        return self._indicators(norm) + [F.col(c).cast("double") for c in self.numeric]

    def feature_array(self) -> Column:
        """The feature vector as array<double>; a null numeric leaves a null element."""
        return F.array(*self.feature_values())

    def complete(self) -> Column:
        """True when every numeric input is present, so the vector is complete."""
        cond = F.lit(True)
        for c in self.numeric:
            cond = cond & F.col(c).isNotNull()
        return cond

    def distinct_inputs(self, rows: DataFrame) -> DataFrame:
        """The input columns and label of rows, each combination that the model tells apart once, with its number of ``rows``.

        A number stands for its interval.  With edges there are only so many combinations, however many rows.
        """
        numbers = [F.col(c).cast("double") for c in self.numeric]
        if self.edges is not None:
            numbers = [by_interval(v, e, [*e, e[-1] + max(1.0, abs(e[-1])) if e else 0.0]) for v, e in zip(numbers, self.edges)]
        numbers = [v.alias(c) for v, c in zip(numbers, self.numeric)]
        written = rows.groupBy(*self.categorical, *numbers, "label").agg(F.count(F.lit(1)).alias("rows"))
        # Each way of writing a category is normalised once, not in every row.
        categories = [normalize_text(c).alias(c) for c in self.categorical]
        return written.groupBy(*categories, *self.numeric, "label").agg(F.sum("rows").alias("rows"))

    def with_vector(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Append an MLlib vector column; rows with a missing numeric get null."""
        return df.withColumn(out, F.when(self.complete(), array_to_vector(self.feature_array())))

    # -- persistence ------------------------------------------------------------

    def to_json(self) -> str:
        return json.dumps(
            {"categorical": self.categorical, "numeric": self.numeric, "levels": [list(map(list, lv)) for lv in self.levels], "edges": self.edges}
        )

    @staticmethod
    def from_json(text: str) -> "CategoryEncoder":
        d = json.loads(text)
        levels = tuple(tuple((cat, int(n)) for cat, n in lv) for lv in d["levels"])
        edges = d.get("edges")
        return CategoryEncoder(tuple(d["categorical"]), tuple(d["numeric"]), levels, None if edges is None else tuple(map(tuple, edges)))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], T.StructType([T.StructField("encoder", T.StringType())])).coalesce(
            1
        ).write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CategoryEncoder":
        return CategoryEncoder.from_json(spark.read.json(path).first()["encoder"])

"""Keyed tables that streams extend without rewriting them.

Every micro-batch appends one layer with its own rows.  Readers merge the layers, by a
rule that gives the same result in any order and grouping, such as "the latest version
of each key".  So that readers don't face ever more layers, every ``fan`` layers are
merged into a wider one, every ``fan`` of those into a still wider one, and so on: a row
is written again once for each level, not once for each micro-batch.

A layer counts once it is complete.  A stop while layers are merged leaves the narrow
ones in force, and the replayed batch merges them again.  Layers that a wider one covers
are no longer read; they can be removed while no stream runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabstudy.session import exists, sub_folders


@dataclass(frozen=True)
class Layers:
    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    fan: int = 8

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; one that is replayed and already complete is left as it is."""
        if not self._complete(batch_id, batch_id):
            self._write(rows, batch_id, batch_id)
        width = 1
        while (batch_id + 1) % (width * self.fan) == 0:
            width *= self.fan
        first = batch_id + 1 - width
        if width > 1 and not self._complete(first, batch_id):
            self._write(self._union(self._cover(first, batch_id + 1)), first, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """The merged table, of all micro-batches or of those before one."""
        found = self._cover(0, before)
        return self._union(found) if len(found) == 1 else self.merge(self._union(found))

    def batch(self, batch_id: int) -> DataFrame:
        """What one micro-batch added."""
        return self._union([(batch_id, batch_id)])

    def _name(self, first: int, last: int) -> str:
        return f"{self.path}/{first:09d}-{last:09d}"

    def _complete(self, first: int, last: int) -> bool:
        return exists(self.spark, f"{self._name(first, last)}/_SUCCESS")

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        self.merge(rows).select(self._union([]).columns).write.mode("overwrite").parquet(self._name(first, last))

    def _cover(self, first: int, before: int | None) -> list[tuple[int, int]]:
        """The fewest complete layers that hold the micro-batches from ``first`` on."""
        spans = sorted((tuple(map(int, n.split("-"))) for n in sub_folders(self.spark, self.path)), key=lambda s: (s[0], -s[1]))
        found, at = [], first
        for a, b in spans:
            if a >= at and (before is None or b < before) and self._complete(a, b):
                found.append((a, b))
                at = b + 1
        return found

    def _union(self, spans: list[tuple[int, int]]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(self._name(*s) for s in spans))

"""Session views and SQL over them."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def register(df: DataFrame, name: str) -> DataFrame:
    """Register df as a session view (replacing one of that name); returns df."""
    df.createOrReplaceTempView(name)
    return df


def sql(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL over the session's views; named parameters bind as :name."""
    return spark.sql(text, args=args or None)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep df in executor memory (spilling to disk) for the block, then release it.

    A lost executor's blocks are recomputed from the plan, so the result stays
    whole.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()

"""Written tables that cut lineage, and connected components over links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.session import run_dir


class Scratch:
    """A new folder in the session's shared storage for the written tables of one run.

    A written table survives the loss of executors, and later steps read it
    instead of repeating the work behind it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.count = spark, run_dir(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, label): the smallest node reachable over ``links`` (a, b), for every linked node.

    Alternates two steps that hang neighbours onto the smallest node around,
    until every component is a star.  Each step is an aggregate and a join, so a
    node with very many links is never gathered in one task.
    """
    edges = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
        )
        edges = scratch.keep(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("label"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)

"""Approximate nearest neighbours by cosine, with multi-index hashing.

Vectors become binary codes: the signs of learned rotations.  Codes are split
into substrings, and every part of the data has one table per substring.  When
two codes differ in at most ``r`` bits, at least one of their ``m`` substrings
differs in at most ``r / m`` (pigeonhole), so probing each table within that
distance finds every code within the radius.  Those are ranked by the cosine of
the original vectors.

Rotations and radius are fitted on a bounded sample; all vectors are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.llm.tables import Scratch

#: Vectors that the rotations are fitted on, and how many of them stand as queries to fit the radius.
SAMPLE, PROBES = 8192, 256
#: Rotations of up to 64 bits each, and bits of a substring.
ROTATIONS, SUBSTRING = 8, 16
#: Share of the sample's true neighbours that the radius must reach.
REACHED = 0.98
#: Queries that tasks hold at once.
BLOCK = 4096


@dataclass
class Codes:
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = vectors @ self.rotation > 0
        packed = np.packbits(bits, axis=1)
        return np.pad(packed, ((0, 0), (0, packed.shape[1] % 2))).view(np.uint16)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between each code of ``a`` and each of ``b``."""
    total = np.zeros((len(a), len(b)), np.uint16)
    for i in range(a.shape[1]):
        total += np.bitwise_count(a[:, i, None] ^ b[None, :, i])
    return total


def fit(sample: np.ndarray, k: int, rotations: int = ROTATIONS, probes: int = PROBES) -> Codes:
    """Rotations that bring the sample close to its signs, and the radius that reaches its true neighbours."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rng = np.random.default_rng(0)
    width, learned = min(64, unit.shape[1]), []
    for _ in range(rotations):
        basis = np.linalg.qr(rng.standard_normal((unit.shape[1], width)))[0]
        flat, turn = unit @ basis, np.eye(width)
        for _ in range(10):
            u, _, v = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = u @ v
        learned.append(basis @ turn)
    codes = Codes(np.concatenate(learned, axis=1), 0)
    near = unit[:probes] @ unit.T
    near[np.arange(len(near)), np.arange(len(near))] = -np.inf
    if len(unit) <= k + 1:
        return Codes(codes.rotation, codes.rotation.shape[1])
    best = np.argpartition(-near, k, axis=1)[:, :k]
    signs = codes.of(unit)
    far = np.take_along_axis(distances(signs[:probes], signs), best, axis=1)
    return Codes(codes.rotation, int(np.quantile(far, REACHED, method="higher")))


def probe(query: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]], n: int, radius: int) -> np.ndarray:
    """Which of ``n`` codes share a substring with the query within the pigeonhole bound.

    With radius = m * t + a, the first a + 1 tables are probed within t bits and the others within t - 1.
    """
    found = np.zeros(n, bool)
    t, a = divmod(radius, len(tables))
    for i, (values, entry) in enumerate(tables):
        bound = t if i <= a else t - 1
        if bound >= 0:
            found |= (np.bitwise_count(values ^ query[i]) <= bound)[entry]
    return found


def usable(vector: Column, size: int) -> Column:
    """Vectors of the right length with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def _leading(score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores and of all that rounding may have put behind them."""
    if len(score) <= k:
        return np.arange(len(score))
    return np.flatnonzero(score >= np.partition(score, -k)[-k] - 1e-9)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = SAMPLE, block: int = BLOCK
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest vectors found for each row where ``is_query`` holds.

    Rows with the query's own id are no candidates; ties go to the smaller id.
    An id that several query rows share is asked once.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part.  A query with fewer than ``k`` vectors
    within the radius is searched again with twice the radius, in the end among all.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = sizes["n"] if sizes else 1
    rows = scratch.keep(rows.where(usable(F.col("v"), size) & F.col("id").isNotNull()))
    chosen = rows.select("v").orderBy(F.xxhash64("id")).limit(sample).toPandas()["v"]
    id_type = rows.schema["id"].dataType.simpleString()
    found = None
    if len(chosen):
        codes = fit(np.stack(chosen.to_numpy()), k)
        queries = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
        radius = codes.radius
        while True:
            hits = _search(rows, queries, Codes(codes.rotation, radius), k, size, id_type, block)
            order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
            top = scratch.keep(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
            full = top.groupBy("query_id").count().where(F.col("count") == k).select(F.col("query_id").alias("id"))
            last = radius >= codes.rotation.shape[1]
            done = top if last else top.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
            found = done if found is None else found.unionByName(done)
            queries = scratch.keep(queries.join(full, "id", "left_anti"))
            if last or queries.isEmpty():
                break
            radius = min(2 * radius + 1, codes.rotation.shape[1])
    if found is None:
        found = spark.createDataFrame([], f"query_id {id_type}, id {id_type}, score double, rank int")
    return found.select("query_id", "rank", "id", "score")


def _search(rows: DataFrame, queries: DataFrame, codes: Codes, k: int, size: int, id_type: str, block: int) -> DataFrame:
    """Up to ``k`` candidates of every query from each part of the rows, queries in blocks."""
    blocks, out = max(1, -(-queries.count() // block)), None
    for b in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toPandas()
        asked = np.stack(held["v"].to_numpy()) if len(held) else np.zeros((0, size))
        unit = asked / np.linalg.norm(asked, axis=1, keepdims=True)
        shared = rows.sparkSession.sparkContext.broadcast((held["id"].to_numpy(), asked, codes.of(unit), codes))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, asked, signs, codes = shared.value
            norms = np.linalg.norm(asked, axis=1)
            for batch in batches:
                own, v = batch.column("id").to_numpy(zero_copy_only=False), _matrix(batch.column("v"), size)
                lengths = np.linalg.norm(v, axis=1)
                stored = codes.of(v / lengths[:, None])
                tables = [np.unique(stored[:, i], return_inverse=True) for i in range(stored.shape[1])]
                parts = []
                for q in range(len(ids)):
                    near = np.flatnonzero(probe(signs[q], tables, len(v), codes.radius))
                    near = near[np.bitwise_count(stored[near] ^ signs[q]).sum(axis=1) <= codes.radius]
                    near = near[own[near] != ids[q]]
                    near = near[_leading(v[near] @ asked[q] / (lengths[near] * norms[q]), k)]
                    # Summed row by row, equal vectors have equal scores wherever they stand.
                    score = (v[near] * asked[q]).sum(axis=1) / (lengths[near] * norms[q])
                    best = np.lexsort((own[near], -score))[:k]
                    parts.append((np.full(len(best), q), own[near][best], score[best]))
                if parts:
                    q, found, score = (np.concatenate(x) for x in zip(*parts))
                    kind = batch.schema.field("id").type
                    yield pa.RecordBatch.from_arrays([pa.array(ids[q], kind), pa.array(found, kind), pa.array(score)], ["query_id", "id", "score"])

        found = rows.select("id", "v").mapInArrow(run, f"query_id {id_type}, id {id_type}, score double")
        out = found if out is None else out.unionByName(found)
    return out

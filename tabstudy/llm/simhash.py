"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Every text gets a 64-bit fingerprint: a bit is 1 when it is set in over half of
the XXH64 hashes of the text's word shingles.  Documents whose fingerprints
differ in few bits are linked, and links make components.

The join walks a binary trie of the distinct fingerprints in pairs of nodes.  A
pair adds up the bits in which its two prefixes differ and is given up as soon
as they exceed the error budget.  Fingerprints within ``k`` bits agree in at
least one of ``k + 1`` blocks, so the trie is laid out once per block with that
block on top, and only fingerprints under the same top node meet.  Nodes with
more than ``LEAF`` fingerprints are split into pairs of child nodes and spread
over tasks, so no group of similar texts is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.tables import Scratch, connected_components

SEED = 42
#: Fingerprints of one pair of trie nodes that a task compares at once, and bits by which a larger pair is split.
LEAF, STEP = 2048, 6


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, both only know ASCII
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp): one row per document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(fps, pa.int64())], ["id", "fp"])

    return rows.mapInArrow(run, rows.select("id", F.lit(0).cast("long").alias("fp")).schema)


def trie_pairs(values: np.ndarray, top: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sorted 64-bit values, equal in their ``top`` first bits, within ``budget`` bits."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    stack = [(0, len(values), 0, len(values), top, 0)]
    while stack:
        a0, a1, b0, b1, depth, used = stack.pop()
        if a0 == a1 or b0 == b1:
            continue
        if (a1 - a0) * (b1 - b0) <= 1 << 12 or depth == 64:
            near = np.bitwise_count(values[a0:a1, None] ^ values[None, b0:b1]) <= budget
            i, j = np.nonzero(near)
            i, j = i + a0, j + b0
            found.append((i[i < j], j[i < j]))
            continue
        bit = np.uint64(1 << (63 - depth))
        am, bm = (lo + int(np.count_nonzero((values[lo:hi] & bit) == 0)) for lo, hi in ((a0, a1), (b0, b1)))
        stack += [(a0, am, b0, bm, depth + 1, used), (am, a1, bm, b1, depth + 1, used)]
        if used < budget:
            stack.append((a0, am, bm, b1, depth + 1, used + 1))
            if a0 != b0:
                stack.append((am, a1, b0, bm, depth + 1, used + 1))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each node to the smallest one reachable over (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def _rotated(fp: str, by: int) -> Column:
    return F.col(fp) if not by else F.shiftleft(fp, by).bitwiseOR(F.shiftrightunsigned(fp, 64 - by))


def link(distinct: DataFrame, max_bits: int, scratch: Scratch, leaf: int = LEAF) -> DataFrame:
    """(a, b): links that connect all fingerprints ``fp`` within ``max_bits`` bits, without listing every pair."""
    if not 0 <= max_bits < 32:
        raise ValueError("max_bits must lie between 0 and 31")
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    top = min(b - a for a, b in zip(edges, edges[1:]))
    layouts = F.explode(F.array(*(F.struct(F.lit(a).alias("turn"), _rotated("fp", a).alias("v")) for a in edges[:-1])))
    rows = distinct.select(layouts.alias("l")).select("l.*")
    # own and other: prefixes of the two trie nodes of a pair, seen from the row's own node.
    rows = rows.withColumn("own", F.shiftrightunsigned("v", 64 - top)).withColumn("other", F.col("own"))
    pair = ["turn", "low", "high"]
    depth, parts = top, []
    masks = [sum(1 << i for i in c) for n in range(max_bits + 1) for c in combinations(range(STEP), n)]
    while True:
        rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        sizes = rows.groupBy(*pair).agg(F.count("*").alias("n"), F.countDistinct("own").alias("sides")) if depth > top else rows.groupBy(*pair).agg(F.count("*").alias("n"))
        live = scratch.keep(sizes.where("n > 1" + (" and (low = high or sides = 2)" if depth > top else "")))
        parts.append((depth, rows.join(live.where(F.col("n") <= leaf).select(*pair), pair)))
        large = live.where(F.col("n") > leaf).select(*pair)
        if depth + STEP > 64 or large.isEmpty():
            parts.append((depth, rows.join(large, pair)))
            break
        depth += STEP
        child = F.shiftrightunsigned("v", 64 - depth).bitwiseAND(F.lit((1 << STEP) - 1))
        split = rows.join(large, pair).select("turn", "v", "own", "other", child.alias("c"), F.explode(F.array(*map(F.lit, masks))).alias("m"))
        rows = scratch.keep(
            split.select(
                "turn",
                "v",
                F.shiftleft("own", STEP).bitwiseOR(F.col("c")).alias("own"),
                F.shiftleft("other", STEP).bitwiseOR(F.col("c").bitwiseXOR(F.col("m"))).alias("other"),
            ).where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_bits)
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for turn, values in zip(b.column("turn").to_pylist(), b.column("values")):
                v = np.unique(values.values.to_numpy().view(np.uint64))
                i, j = trie_pairs(v, 0, max_bits)
                by = np.uint64(turn)
                back = (v if not turn else (v >> by) | (v << np.uint64(64 - turn))).view(np.int64)
                lefts.append(back[i])
                rights.append(back[j])
            x, y = spanning(np.concatenate(lefts), np.concatenate(rights))
            yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

    links = None
    for _, part in parts:
        groups = part.groupBy(*pair).agg(F.collect_list("v").alias("values")).select("turn", "values")
        found = groups.mapInArrow(compare, "a long, b long")
        links = found if links is None else links.unionByName(found)
    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Null and wordless texts have fingerprint 0 and
    are linked like any other.  Rows with a null id get the component's smallest
    id, or null where it has none.  Repeated rows are returned as often as they come.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    marked = scratch.keep(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = scratch.keep(marked.groupBy("fp").agg(F.min("id").alias("first")))
    labels = connected_components(link(distinct.select("fp"), max_bits, scratch), scratch)
    linked = labels.join(distinct, labels["node"] == distinct["fp"]).select("fp", "label", "first")
    lowest = linked.groupBy("label").agg(F.min("first").alias("lowest"))
    classes = distinct.join(linked.join(lowest, "label").select("fp", "lowest"), "fp", "left")
    classes = classes.select("fp", F.coalesce("lowest", "first").alias("component_id"))
    return marked.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )

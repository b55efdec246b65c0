"""Repeated and nearly repeated lines across a corpus, by a deletion-neighbourhood join.

Lines are sequences of words, and one edit inserts, deletes or replaces a word.
Two lines are one edit apart exactly when they agree after one word is left out:
of both at the same place (replaced), or only of the longer one (deleted).  So
every line emits hashed keys of itself with each word left out, equal keys join,
and the edit distance of what they bring together is verified on the words.  Of
lines that are equal or one edit apart, the earliest stays.

All lines that share such a key are within one edit of each other, so each line
only meets the earliest of its group; no pairs are listed.  Lines that are one
edit apart also agree in their first or last half, so only lines that share a
half with another line emit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import flat, slices
from tabstudy.llm.tables import Scratch
from tabstudy.llm.words import BACK, BASE, powers, span_hashes

#: One edit counts as near only when the longer line has so many words; shorter lines must be equal.
MIN_WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(h: np.ndarray, *salts) -> np.ndarray:
    for s in salts:
        h = (h ^ (np.asarray(s).astype(np.uint64) + np.uint64(0x9E37))) * _SECOND
        h = h ^ (h >> np.uint64(29))
    return h


class Sequences:
    """Hashes of any run of words."""

    def __init__(self, words: np.ndarray, base: np.uint64 = BASE, back: np.uint64 = BACK):
        self.back = powers(back, len(words))
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(base, len(words))[: len(words)], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.back[start]


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words, the first word of every line, and the first line of every text."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    begins = gap[:-1] & ~gap[1:]
    ends = ~gap[:-1] & gap[1:]
    cut = rows[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[~gap[cut] & ~gap[cut + 1]]  # a word never runs on into the next text
    begins[joined] = ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    breaks = np.flatnonzero(data == 10)
    first_line = np.searchsorted(breaks, rows) + np.arange(len(rows))
    text = np.searchsorted(rows, start, side="right") - 1
    line = np.searchsorted(breaks, start) + text
    return start, end, np.searchsorted(line, np.arange(first_line[-1] + 1)), first_line


def halves(seq: Sequences, a: np.ndarray, b: np.ndarray, min_words: int) -> list[pa.Array]:
    """Keys of the first and last half, for partners of at most the line's length and for those one word longer."""
    keys = []
    for more in (0, 1):
        n = b - a + more
        head = n // 2
        for side, h in enumerate((seq.of(a, a + head), seq.of(b - (n - head), b))):
            keys.append(pa.array(mixed(h, n, side).view(np.int64), mask=n < min_words))
    return keys


def _line_keys(part: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    data, rows = flat(part.column("text"))
    start, end, first, first_line = word_bounds(data, rows)
    full = np.flatnonzero(np.diff(first) > 0)
    text = np.searchsorted(first_line, full, side="right") - 1
    a, b = first[full], first[full + 1]
    words = span_hashes(data, start, end)
    seq = Sequences(words)
    # Equal lines are told by two hashes, 128 bits together.
    whole, other = mixed(seq.of(a, b), b - a), mixed(Sequences(mixed(words, 1)).of(a, b), b - a)
    return pa.RecordBatch.from_arrays(
        [
            part.column("id").take(pa.array(text)),
            pa.array(full - first_line[text], pa.int64()),
            pa.array(whole.view(np.int64)),
            pa.array(other.view(np.int64)),
            *halves(seq, a, b, min_words),
        ],
        ["id", "line", "whole", "other", "k0", "k1", "k2", "k3"],
    )


def variants(words: list[str], sides: set[int]) -> tuple[list[int], list[int], list[int]]:
    """Keys of a line with one word left out in place, with one word deleted, and of the line itself.

    ``sides`` says which halves another line shares, so which places can differ.
    """
    n = len(words)
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    h = span_hashes(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    seq = Sequences(h)
    at = np.arange(n // 2 if 0 in sides else n, n)
    if 1 in sides:
        at = np.union1d(at, np.arange(0, n // 2))
    head, tail = seq.total[at], seq.total[n] - seq.total[at + 1]
    replaced = mixed(head + tail, n, at, 7)
    deleted = mixed(head + tail * BACK, 8)
    own = mixed(seq.total[n:], 8) if sides & {2, 3} else np.zeros(0, np.uint64)
    return tuple(x.view(np.int64).tolist() for x in (replaced, np.unique(deleted), own))


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether at most one word must be inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    if len(a) == len(b):
        return a[same + 1 :] == b[same + 1 :]
    return a[same + 1 :] == b[same:] if len(a) > len(b) else a[same:] == b[same + 1 :]


def _near(docs: DataFrame, distinct: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, line) of distinct lines with an earlier line one edit away."""
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("side"), F.col(f"k{i}").alias("key")) for i in range(4))))
    each = distinct.select("pos", keys.alias("k")).select("pos", "k.*").where("key is not null")
    shared = each.groupBy("key").count().where("count > 1").select("key")
    wanted = scratch.keep(
        each.join(shared, "key").groupBy("pos.id").agg(F.collect_list(F.struct("pos.line", "side")).alias("wanted"))
    )
    # Neither side of the joins with texts has a size bound, so none is broadcast.
    found = docs.join(wanted.withColumnRenamed("id", "other_id").hint("merge"), F.col("id").eqNullSafe(F.col("other_id"))).select("id", "text", "wanted")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, lines, texts, keys = [], [], [], ([], [], [])
                for i, (text, asked) in enumerate(zip(part.column("text"), part.column("wanted"))):
                    sides: dict[int, set[int]] = {}
                    for x in asked.as_py():
                        sides.setdefault(x["line"], set()).add(x["side"])
                    raw = text.as_py().encode().split(b"\n")
                    for line, s in sides.items():
                        words = [w.decode() for w in raw[line].split()] if line < len(raw) else []
                        if words:
                            rows.append(i)
                            lines.append(line)
                            texts.append(" ".join(words))
                            for all_keys, new in zip(keys, variants(words, s)):
                                all_keys.append(new)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(lines, pa.int64()), pa.array(texts, pa.string())]
                    + [pa.array(k, pa.list_(pa.int64())) for k in keys],
                    ["id", "line", "words", "replaced", "deleted", "own"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    emitted = found.mapInArrow(emit, f"id {id_type}, line long, words string, replaced array<long>, deleted array<long>, own array<long>")
    lines = scratch.keep(emitted.withColumn("pos", F.struct("id", "line")).drop("id", "line"))
    kinds = ["replaced", "deleted", "own"]
    tagged = F.flatten(F.array(*(F.transform(k, lambda x, k=k: F.struct(F.lit(i).alias("kind"), x.alias("key"))) for i, k in enumerate(kinds))))
    keyed = lines.select("pos", F.explode(tagged).alias("k")).select("pos", "k.*")
    first = lambda i: F.min(F.when(F.col("kind") == i, F.col("pos")))
    groups = keyed.groupBy("key").agg(F.count("*").alias("n"), first(0).alias("f0"), first(2).alias("f1"), first(1).alias("f2")).where("n > 1")
    partner = F.when(F.col("kind") == 0, F.col("f0")).when(F.col("kind") == 1, F.col("f1")).otherwise(F.col("f2"))
    pairs = keyed.join(groups, "key").select("pos", partner.alias("earlier")).where("earlier < pos")
    pairs = pairs.groupBy("pos").agg(F.min("earlier").alias("earlier"))
    texts = lines.select(F.struct(F.col("pos.id"), F.col("pos.line")).alias("pos"), "words").dropDuplicates(["pos"])
    both = pairs.join(texts, "pos").join(texts.select(F.col("pos").alias("earlier"), F.col("words").alias("before")), "earlier")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            same = [one_edit_apart(x.as_py().split(" "), y.as_py().split(" ")) for x, y in zip(b.column("words"), b.column("before"))]
            yield b.select(["id", "line"]).filter(pa.array(same, pa.bool_()))

    return both.select("pos.id", "pos.line", "words", "before").mapInArrow(verify, f"id {id_type}, line long")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(row, text, n_lines, n_kept): all other columns of each row as a struct, and its text without repeated lines.

    A line goes when an earlier one, by document id and place, has the same words
    or, from ``min_words`` words on, is one word away.  Lines without words stay.
    A null text stays null and has no lines.  Rows that repeat an id count as one
    document: a line that stays in one of them stays in all.
    """
    scratch = Scratch(docs.sparkSession, "dedup_lines")
    row = F.struct(*(F.col(c) for c in docs.columns if c != text_col))
    rows = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = rows.select("id", "text").where("text is not null")
    id_type = rows.schema["id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _line_keys(part, min_words)

    lines = texts.mapInArrow(keys, f"id {id_type}, line long, whole long, other long, k0 long, k1 long, k2 long, k3 long")
    distinct = scratch.keep(
        lines.groupBy("whole", "other")
        .agg(F.min(F.struct("id", "line")).alias("pos"), *(F.first(f"k{i}").alias(f"k{i}") for i in range(4)))
        .drop("whole", "other")
    )
    near = scratch.keep(_near(texts, distinct, scratch))
    same = F.col("id").eqNullSafe(F.col("near_id")) & (F.col("line") == F.col("near_line"))
    stay = distinct.select("pos.*").join(near.toDF("near_id", "near_line"), same, "left_anti")
    stay = stay.groupBy(F.col("id").alias("stay_id")).agg(F.collect_list("line").alias("stay"))
    joined = rows.join(stay.hint("merge"), F.col("id").eqNullSafe(F.col("stay_id")), "left").select("row", "text", "stay")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, counts, kept = [], [], []
                for text, stay in zip(part.column("text"), part.column("stay")):
                    if not text.is_valid:
                        texts.append(None)
                        counts.append(0)
                        kept.append(0)
                        continue
                    all_lines = text.as_py().encode().split(b"\n")
                    here = set(stay.as_py() or ())
                    left = [x for i, x in enumerate(all_lines) if i in here or not x.split()]
                    texts.append(b"\n".join(left).decode())
                    counts.append(len(all_lines))
                    kept.append(len(left))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(kept, pa.int64())],
                    ["row", "text", "n_lines", "n_kept"],
                )

    zero = F.lit(0).cast("long")
    return joined.mapInArrow(cut, joined.select("row", "text", zero.alias("n_lines"), zero.alias("n_kept")).schema)

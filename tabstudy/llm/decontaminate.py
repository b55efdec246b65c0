"""Benchmark passages in training documents, found with suffix arrays.

Each task builds suffix arrays over the words of its shards of documents, then
binary-searches every benchmark suffix in them.  Runs of hits along one item are
one verbatim match, reported with its place and length in words.  Documents
never move between tasks, so passages that very many documents share cost no
more than others.  The benchmark reaches the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import slices
from tabstudy.llm.tables import Scratch
from tabstudy.llm.words import words_of

WINDOW = 10
#: Text of the benchmark that tasks hold at once.
BLOCK_BYTES = 16 << 20
#: Names of items that a task returns at once; a document with more is returned alone.
NAMES = 1 << 18

MATCHES = "array<struct<item_id:string,doc_word:long,item_word:long,length:long>>"
_MATCH = pa.struct([("item_id", pa.string()), ("doc_word", pa.int64()), ("item_word", pa.int64()), ("length", pa.int64())])


@dataclass
class Suffixes:
    """The benchmark's windows: for each, its words (as numbers), width, item and place.

    Items of the same words are one item with several names.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    width: np.ndarray
    item: np.ndarray
    place: np.ndarray
    names: list[list[str]]


def suffixes_of(items: list[tuple[str, str | None]], window: int) -> Suffixes:
    alike: dict[bytes, int] = {}
    names: list[list[str]] = []
    texts = []
    w = words_of(pa.array([t for _, t in items], pa.large_string()))
    hashes = w.hashes()
    for (name, text), a, b in zip(items, w.first[:-1], w.first[1:]):
        k = alike.setdefault(hashes[a:b].tobytes(), len(names))
        if k == len(names):
            names.append([])
            texts.append(text)
        names[k].append(name)
    w = words_of(pa.array(texts, pa.large_string()))
    vocabulary, number = np.unique(w.hashes(), return_inverse=True)
    number = np.append(number + 1, np.zeros(window, np.int64))
    sizes = np.diff(w.first)
    windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    width = np.minimum(sizes[item], window)
    words = number[(w.first[:-1][item] + place)[:, None] + np.arange(window)]
    words[np.arange(window) >= width[:, None]] = 0
    return Suffixes(vocabulary, words, width, item, place, [sorted(set(n)) for n in names])


def suffix_array(stream: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``stream`` sorted by the ``depth`` numbers from there on, by doubling ranks."""
    rank, reach = stream.astype(np.int64), 1
    while reach < depth:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (ahead.max(initial=0) + 1) + ahead, return_inverse=True)[1]
        reach *= 2
    return np.argsort(rank, kind="stable")


def search(stream: np.ndarray, order: np.ndarray, s: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """For every benchmark suffix, the range of ``order`` whose places begin with its words."""
    span = np.arange(s.words.shape[1])
    beyond = span >= s.width[:, None]
    padded = np.append(stream, np.zeros(len(span), stream.dtype))
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(s.width), np.int64), np.full(len(s.width), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            theirs, ours = padded[order[mid][:, None] + span], s.words[open_]
            differ = (theirs != ours) & ~beyond[open_]
            at = (np.arange(len(open_)), differ.argmax(axis=1))
            right = np.where(differ[at], theirs[at] < ours[at], upper)
            low[open_] = np.where(right, mid + 1, low[open_])
            high[open_] = np.where(right, high[open_], mid)
        bounds.append(low)
    return bounds[0], bounds[1]


def shard_matches(texts: pa.Array, s: Suffixes) -> tuple[np.ndarray, list[list[dict]], list[set[int]]]:
    """Word counts of a shard's texts, each text's longest verbatim matches, and the item numbers behind them."""
    w = words_of(texts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[set[int]] = [set() for _ in range(len(texts))]
    counts = np.diff(w.first)
    if not len(w.start) or not len(s.width):
        return counts, found, items
    h = w.hashes()
    number = np.minimum(np.searchsorted(s.vocabulary, h), len(s.vocabulary) - 1)
    number = np.where(s.vocabulary[number] == h, number + 1, 0)
    # Only runs of benchmark words that are long enough for a window can hold a match.
    breaks = number == 0
    run = np.cumsum(breaks | np.isin(np.arange(len(number)), w.first[:-1]))
    long_enough = np.bincount(run, ~breaks)[run] >= s.width.min()
    place = np.flatnonzero(long_enough & ~breaks)
    if not len(place):
        return counts, found, items
    gap = np.cumsum(np.diff(run[place], prepend=run[place[0]]) > 0)
    spot = np.arange(len(place)) + gap  # a zero stands between runs
    stream = np.zeros(spot[-1] + 1, np.int64)
    stream[spot] = number[place]
    origin = np.zeros(len(stream), np.int64)
    origin[spot] = place
    order = suffix_array(stream, s.words.shape[1])
    low, high = search(stream, order, s)
    hits = high - low
    suffix = np.repeat(np.arange(len(hits)), hits)
    at = origin[order[np.arange(len(suffix)) + np.repeat(low - (np.cumsum(hits) - hits), hits)]]
    # Windows that follow each other in both texts are one match.
    item, step = s.item[suffix], s.place[suffix]
    doc = np.searchsorted(w.first, at, side="right") - 1
    o = np.lexsort((at, at - step, item, doc))
    item, step, at, doc, width = item[o], step[o], at[o], doc[o], s.width[suffix][o]
    new = np.ones(len(o), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(step) != 1) | (np.diff(item) != 0) | (np.diff(doc) != 0)
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(o))) - 1 + width[heads]
    for k, n in zip(heads, lengths):
        found[doc[k]].append({"item_id": s.names[item[k]][0], "doc_word": int(at[k] - w.first[doc[k]]), "item_word": int(step[k]), "length": int(n)})
        items[doc[k]].add(int(item[k]))
    return counts, found, items


def _parts(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive places whose sizes add up to ``most``, or of one larger place."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    yield start, len(sizes)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(row, n_words, matches, items): every row of ``docs`` as a struct, with its benchmark matches.

    A match is at least ``window`` consecutive words long, or a whole item of
    fewer words.  Items of the same words match as the one with the smallest id;
    ``items`` lists the ids of all of them.  Null texts have no words; items without words match nothing.
    A benchmark of more than ``block_bytes`` takes one pass over the documents
    for each block.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(item_text).cast("string").alias("t")).where("i is not null")
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(MATCHES).alias("matches"),
        F.array().cast("array<string>").alias("items"),
    )
    scratch = Scratch(docs.sparkSession, "find_passages") if blocks > 1 else None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == k).collect()
        suffixes = docs.sparkSession.sparkContext.broadcast(suffixes_of([(r["i"], r["t"]) for r in block], window))

        def run(batches: Iterator[pa.RecordBatch], suffixes=suffixes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    counts, found, items = shard_matches(part.column("text"), suffixes.value)
                    names = suffixes.value.names
                    for a, b in _parts([sum(len(names[i]) for i in x) for x in items], NAMES):
                        now = part.slice(a, b - a)
                        new = [pa.array(found[a:b], pa.list_(_MATCH)), pa.array([[n for i in x for n in names[i]] for x in items[a:b]], pa.list_(pa.string()))]
                        for k, c in enumerate(("matches", "items")):
                            if pa.compute.list_value_length(now.column(c)).to_numpy(zero_copy_only=False).any():
                                new[k] = pa.array([x + y for x, y in zip(now.column(c).to_pylist(), new[k].to_pylist())], new[k].type)
                        yield pa.RecordBatch.from_arrays(
                            [now.column("row"), now.column("text"), pa.array(counts[a:b], pa.int64()), *new], ["row", "text", "n_words", "matches", "items"]
                        )

        rows = rows.mapInArrow(run, rows.schema)
        if k + 1 < blocks:
            rows = scratch.keep(rows)
    return rows.drop("text")


def hit_words(matches: str = "matches"):
    """How many words of a document lie in any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["length"]).alias("b"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("n"), zero.alias("to")),
        lambda s, m: F.struct(
            (s["n"] + F.greatest(zero, m["b"] - F.greatest(m["a"], s["to"]))).alias("n"), F.greatest(s["to"], m["b"]).alias("to")
        ),
        lambda s: s["n"],
    )


def matched_items(items: str = "items"):
    """The distinct items a document holds, sorted as text."""
    return F.array_sort(F.array_distinct(items))

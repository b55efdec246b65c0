"""Stretches of a text in which the same words come again and again, period after period.

A text's words enter a suffix automaton one by one.  Its link tree holds every
substring, and each node knows where its substrings last ended.  The nodes with one
such end form a path, so appending a word recolours the path from the new text's node
to the root, one path segment after the other.  A segment last coloured at ``e``, whose
longest substring has ``length`` words, shows that the text now ending at ``i`` repeats
what ended at ``e``.  If the distance ``i - e`` is at most ``length``, the two touch:
that is a square, and ``i - e`` is its smallest period.  Squares that follow each other
with one period and one start make up a run.

A segment needs no list of nodes: the substrings of one colour are the suffixes of the
text up to ``e`` that are longer than those of the node ``above[e]``, which ``owner[e]``
recoloured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import flat, slices, with_text

#: Words of the sequences that show whether a place can be part of a run.
GRAM = 3


def runs(words: list[int], min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of at least both sizes, ``min_periods`` being two or more."""
    follow: list[dict[int, int]] = [{}]
    length, link, ended = [0], [-1], [-1]  # per node; ``ended``: an end of its substrings, from which the last one is found
    low, above, owner = ([0] * len(words) for _ in range(3))  # per path segment
    found: dict[tuple[int, int], int] = {}
    last = 0
    for i, word in enumerate(words):
        new = len(length)
        follow.append({})
        length.append(i + 1)
        link.append(0)
        ended.append(i)
        p, last = last, new
        while p >= 0 and word not in follow[p]:
            follow[p][word] = new
            p = link[p]
        if p < 0:
            continue
        node = follow[p][word]
        if length[node] > length[p] + 1:
            # Only the shorter substrings of the node end here too: they get a node of their own.
            split = len(length)
            follow.append(follow[node].copy())
            length.append(length[p] + 1)
            link.append(link[node])
            ended.append(ended[node])
            link[node], old, node = split, node, split
            while p >= 0 and follow[p].get(word) == old:
                follow[p][word] = split
                p = link[p]
        link[new] = node
        while node:
            size, e = length[node], ended[node]
            while low[e] >= size:
                e = owner[e]
            period = i - e
            if period <= size:
                found[i - size - period + 1, period] = i
            ended[node] = i
            low[e], above[e], owner[e], node = size, node, i, above[e]
    sized = ((start, end - start + 1, period) for (start, period), end in found.items())
    return sorted(r for r in sized if r[1] >= max(min_words, min_periods * r[2]))


def stretches(words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Bounds of the stretches outside of which no run of three periods and ``min_words`` words can lie.

    In such a run, every sequence of GRAM words comes again one period later or earlier.
    """
    n = len(words) - GRAM + 1
    if n < 1:
        return []
    gram = words[:n].astype(np.uint64)
    for i in range(1, GRAM):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + words[i : n + i].astype(np.uint64)
    order = np.argsort(gram)
    same = np.zeros(n + 1, bool)
    same[1:-1] = gram[order[1:]] == gram[order[:-1]]
    again = np.zeros(n + 2, bool)
    again[1 + order] = same[1:] | same[:-1]
    edge = np.flatnonzero(again[1:] != again[:-1])
    bounds = zip(edge[::2].tolist(), (edge[1::2] + GRAM - 1).tolist())
    return [(a, b) for a, b in bounds if b - a >= min_words]


def find_runs(docs: DataFrame, text_col: str = "text", min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """(row, n_words, runs, collapsed): each row of ``docs`` as a struct with its runs of repeated words.

    Words are separated by ASCII white space.  A run is a stretch of words with a smallest
    period, as long as ``min_words`` and ``min_periods`` periods at least, that neither
    neighbour extends.  ``runs`` lists start (words from 0), length and period, by start and
    period.  ``collapsed`` holds the text's words, joined by single spaces, without those
    that stand in any run after its first period.  Null and empty texts have no words and
    no runs; their ``collapsed`` is empty.  ``min_periods`` is three or more.
    """
    if min_periods < 3 or min_words < GRAM + 1:
        raise ValueError(f"runs have three periods and {GRAM + 1} words at least")
    rows = docs.select(F.struct("*").alias("row"))
    run_type = "array<struct<start:bigint,length:bigint,period:bigint>>"
    schema = rows.select("row", *(F.lit(None).cast(t).alias(c) for c, t in (("n_words", "long"), ("runs", run_type), ("collapsed", "string")))).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in batches:
            for part in slices(with_text(batch, text_col), "text"):
                data, starts = flat(part.column("text"))
                whole, texts = data.tobytes(), []
                for a, b in zip(starts[:-1], starts[1:]):
                    texts.append(_collapse(whole[a:b].split(), min_words, min_periods))
                n, found, collapsed = zip(*texts)
                new = [pa.array(n, pa.int64()), pa.array(found, kind), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("row"), *new], ["row", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(search, schema)


def _collapse(words: list[bytes], min_words: int, min_periods: int) -> tuple[int, list[dict], bytes]:
    number: dict[bytes, int] = {}
    ids = [number.setdefault(w, len(number)) for w in words]
    found, repeated = [], set()
    for a, b in stretches(np.array(ids, np.int64), min_words):
        for start, length, period in runs(ids[a:b], min_words, min_periods):
            found.append({"start": a + start, "length": length, "period": period})
            repeated.update(range(a + start + period, a + start + length))
    kept = [w for i, w in enumerate(words) if i not in repeated] if repeated else words
    return len(words), found, b" ".join(kept)

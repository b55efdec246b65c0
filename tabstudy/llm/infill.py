"""Fill-in-middle examples, cut at line ends that a learned rank index finds.

Most line ends of a text lie close to a straight line over their rank.  The index
fits straight segments to the offsets of all line ends, so that none is further off
than ``BOUND`` bytes, and keeps what is left over in one byte for each end.  A cut
after the k-th line is predicted from its segment and set right by the stored rest,
so it is exact.

A text becomes prefix, middle and suffix, and is written in one of two orders with a
marker before each part: ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix,
middle).  Which cuts and order a text gets follows from a hash of its key, so a
repeated run gives the same examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import flat, slices, with_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest distance in bytes between an offset and its segment, so that the rest fits one byte.
BOUND = 127


@dataclass
class RankIndex:
    """The offset of each rank: segments by first rank, with offset and slope, and the rest of each rank."""

    first: np.ndarray
    offset: np.ndarray
    slope: np.ndarray
    rest: np.ndarray

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, rank, side="right") - 1
        return self._line(at, rank) + self.rest[rank]

    def _line(self, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return self.offset[at] + np.rint((rank - self.first[at]) * self.slope[at]).astype(np.int64)

    @classmethod
    def fit(cls, offsets: np.ndarray, bound: int = BOUND) -> "RankIndex":
        """Halve segments until every offset lies within ``bound`` of the line through its segment's ends.

        All segments are tested at once, so there are at most log2(n) passes.
        """
        ranks, first = np.arange(len(offsets)), np.zeros(1, np.int64)
        if not len(offsets):
            return cls(ranks, ranks, ranks, ranks)
        while True:
            last = np.append(first[1:], len(offsets)) - 1
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            index = cls(first, offsets[first], slope, np.zeros(0, np.int8))
            rest = offsets - index._line(np.repeat(np.arange(len(first)), last - first + 1), ranks)
            far = np.maximum.reduceat(np.abs(rest), first) > bound
            if not far.any():
                return cls(first, index.offset, slope, rest.astype(np.int8))
            first = np.union1d(first, (first[far] + last[far] + 1) // 2)


def line_ends(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text's start and of the ends of its lines, and the rank of each text's start.

    A line ends after its line feed; what follows the last one is a line too.
    """
    ends = np.flatnonzero(data == 10) + 1
    full = rows[1:] > rows[:-1]
    open_end = rows[1:][full]
    ends = np.union1d(ends, open_end)
    before = np.searchsorted(ends, rows[:-1], side="right")
    first = before + np.arange(len(before))
    return np.insert(ends, before, rows[:-1]), first


def choices(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that a key and a seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100, spm_rate: int = 50
) -> DataFrame:
    """(row, n_lines, form, prefix, middle, output): each row of ``docs`` as a struct with its example.

    Each text is cut after two lines that its key decides; both cuts may fall together or
    on an end, so that parts can be empty.  ``rate`` percent of the texts are cut, and
    ``spm_rate`` percent of those take the suffix first.  Others are ``plain``: their
    output is the text, prefix and middle are null.  Plain are also null and empty texts
    (output empty) and texts that hold a marker.  Rows with a null key share one choice, as
    do rows with equal keys.
    """
    names = ["h1", "h2", "h3", "h4"]
    rows = docs.select(
        F.struct("*").alias("row"),
        *(h.alias(n) for n, h in zip(names, choices(F.col(key), seed))),
    )
    schema = rows.select("row", F.lit(0).cast("long").alias("n_lines"), *(F.lit("").alias(c) for c in ("form", "prefix", "middle", "output"))).schema
    for field in schema.fields[1:]:
        field.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(with_text(batch, text_col), "text"):
                yield _examples(part, rate, spm_rate)

    return rows.mapInArrow(run, schema)


def _examples(part: pa.RecordBatch, rate: int, spm_rate: int) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text"), "")
    data, rows = flat(texts)
    offsets, first = line_ends(data, rows)
    index = RankIndex.fit(offsets)
    n = np.append(first[1:], len(offsets)) - first - 1
    h1, h2, h3, h4 = (part.column(c).to_numpy() for c in ("h1", "h2", "h3", "h4"))
    a, b = h1 % (n + 1), h2 % (n + 1)
    cut, end = index[first + np.minimum(a, b)], index[first + np.maximum(a, b)]
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (h3 % 100 >= rate)
    form = np.where(plain, "plain", np.where(h4 % 100 < spm_rate, "spm", "psm"))
    whole = data.tobytes()
    prefix, middle, output = [], [], []
    for kind, start, x, y, stop in zip(form, rows[:-1], cut, end, rows[1:]):
        if kind == "plain":
            prefix.append(None)
            middle.append(None)
            output.append(whole[start:stop])
            continue
        p, m, s = whole[start:x], whole[x:y], whole[y:stop]
        prefix.append(p)
        middle.append(m)
        lead = (PREFIX.encode(), p, SUFFIX.encode(), s) if kind == "psm" else (SUFFIX.encode(), s, PREFIX.encode(), p)
        output.append(b"".join((*lead, MIDDLE.encode(), m)))
    new = [pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()), *(pa.array(x, pa.string()) for x in (prefix, middle, output))]
    return pa.RecordBatch.from_arrays([part.column("row"), *new], ["row", "n_lines", "form", "prefix", "middle", "output"])


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of, from its output and form alone."""
    after = lambda text, marker: F.substring(text, F.length(F.substring_index(text, marker, 1)) + 1 + len(marker), F.length(text))
    head, middle = F.substring_index(output, MIDDLE, 1), after(output, MIDDLE)
    first = lambda second: F.substring(F.substring_index(head, second, 1), F.lit(4), F.length(head))
    return (
        F.when(form == "psm", F.concat(first(SUFFIX), middle, after(head, SUFFIX)))
        .when(form == "spm", F.concat(after(head, PREFIX), middle, first(PREFIX)))
        .otherwise(output)
    )

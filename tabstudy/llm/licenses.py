"""License notices in texts, exact and fuzzy.

Exact phrases are places where a phrase's words stand one after the other.
Short notices are also found with a bounded number of character edits: a notice
is split into one more part than it may have edits, so at least one part stands
unharmed; such exact seeds locate candidates, and the ``regex`` library's
bounded-error matching verifies the edits around them and reports the span.  It
reads the text with one space between words, so that line breaks, indents and
comment signs are no edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import flat, slices
from tabstudy.llm.words import IN_WORD, IN_WORD_RE, words_of

#: Labels of exact phrases.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Labels of notices that may carry edits.
NOTICES = {
    "apache": "licensed under the apache license version",
    "bsd": "redistribution and use in source and binary forms with or without modification",
    "cc-by": "licensed under cc by",
    "gpl": "licensed under the gnu general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "subject to the terms of the mozilla public license",
    "reserved": "all rights reserved",
}
#: Of a notice's letters, one in so many may be edited.
LETTERS_PER_EDIT = 12

_GAP = b"[^" + IN_WORD_RE + b"]+"
_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])
SPANS = "array<struct<label:string,start:long,end:long,edits:long>>"


def _phrase(words: list[str]) -> re.Pattern:
    """The words in a row; the word before is checked apart, so that the search can jump to the first one."""
    return re.compile(_GAP.join(re.escape(w.encode()) for w in words) + b"(?![" + IN_WORD_RE + b"])")


@dataclass
class Notice:
    label: str
    text: str
    seeds: list[re.Pattern] = field(init=False)
    fuzzy: regex.Pattern = field(init=False)
    reach: int = field(init=False)
    edits: int = field(init=False)

    def __post_init__(self) -> None:
        words = self.text.split()
        self.edits = min(len(words) - 1, max(1, sum(map(len, words)) // LETTERS_PER_EDIT))
        parts = np.array_split(np.arange(len(words)), self.edits + 1)
        self.seeds = [re.compile(_GAP.join(re.escape(words[i].encode()) for i in part)) for part in parts]
        self.fuzzy = regex.compile(f"(?b)(?:{regex.escape(' '.join(words))}){{e<={self.edits}}}")
        self.reach = len(self.text) + self.edits


def notice_spans(lower: str, seeds: list[tuple[int, int]], notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of a notice around its seeds, leftmost first and without overlap."""
    found, done = [], 0
    for start, end in sorted(seeds):
        if start < done:
            continue
        low, high = max(done, end - notice.reach), start + notice.reach
        # The best match around may be another notice, which has seeds of its own.
        while (m := notice.fuzzy.search(lower, low, high)) and not m.start() < end:
            high = m.start()
        if m and m.end() > m.start():
            found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
            done = m.end()
    return found


def spaced(raw: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """A lower-cased text with one space for each run of other characters between words.

    Also the place in it of each byte of ``raw``, and the place in the text of
    each of its characters, both in characters.
    """
    inside, first = IN_WORD[raw], (raw & 0xC0) != 0x80
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    kept[:1] = True
    begins = kept & first
    place = np.concatenate([[0], np.cumsum(begins)])
    return np.where(inside, raw, 32).astype(np.uint8)[kept].tobytes().decode(), place, (np.cumsum(first) - 1)[begins]


def scan(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """(row, n_words, places, spans): every row of ``docs`` as a struct and the notices in its text.

    ``places``: (label, word) of each exact phrase, words counted from 0.
    ``spans``: (label, start, end, edits) of each notice, in characters.
    Null texts are empty and hold nothing.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    out = rows.select(
        "row",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<label:string,word:long>>").alias("places"),
        F.array().cast(SPANS).alias("spans"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(label, _phrase(p.split())) for label, p in phrases.items()]
        fuzzy = [Notice(label, t) for label, t in notices.items()]
        for batch in batches:
            for part in slices(batch, "text"):
                yield _scan(part, exact, fuzzy)

    return rows.mapInArrow(run, out.schema)


def _scan(part: pa.RecordBatch, exact: list[tuple[str, re.Pattern]], fuzzy: list[Notice]) -> pa.RecordBatch:
    texts = pc.binary_join_element_wise(pc.fill_null(part.column("text"), ""), "\n", "")  # no word touches the next text
    w, (_, bounds) = words_of(texts), flat(texts)
    data = w.data.tobytes()
    row_of = lambda at: int(np.searchsorted(bounds, at, side="right")) - 1
    places: list[list[dict]] = [[] for _ in range(len(part))]
    seeds: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for label, pattern in exact:
        at = 0
        while m := pattern.search(data, at):
            row, at = row_of(m.start()), m.start() + 1
            if m.end() > bounds[row + 1]:  # it runs on into the next text
                continue
            word = int(np.searchsorted(w.start, m.start()))
            if word < len(w.start) and w.start[word] == m.start():
                places[row].append({"label": label, "word": word - int(w.first[row])})
    for k, notice in enumerate(fuzzy):
        for seed in notice.seeds:
            for m in seed.finditer(data):
                row = row_of(m.start())
                seeds.setdefault(row, {}).setdefault(k, []).append((m.start(), m.end()))
    spans: list[list[dict]] = [[] for _ in range(len(part))]
    for row, by_notice in seeds.items():
        raw = w.data[bounds[row] : bounds[row + 1]]
        lower, place, origin = spaced(raw)
        for k, found in by_notice.items():
            near = [(int(place[a - bounds[row]]), int(place[min(b, bounds[row + 1]) - bounds[row]])) for a, b in found]
            spans[row] += [{"label": fuzzy[k].label, "start": int(origin[a]), "end": int(origin[b - 1]) + 1, "edits": e} for a, b, e in notice_spans(lower, near, fuzzy[k])]
    kind = pa.struct([("label", pa.string()), ("word", pa.int64())])
    return pa.RecordBatch.from_arrays(
        [part.column("row"), pa.array(np.diff(w.first), pa.int64()), pa.array(places, pa.list_(kind)), pa.array(spans, pa.list_(_SPAN))],
        ["row", "n_words", "places", "spans"],
    )

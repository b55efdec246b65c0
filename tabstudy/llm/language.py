"""Language identification by prediction by partial matching.

Each language has byte context trees of variable order.  A symbol is coded in
the longest context seen in training; where that context never saw the symbol,
an escape is coded and the next shorter context takes over.  Statistics are
frozen after training, so the code length of every (context, symbol) pair is a
constant, and a text's exact code length is a sum over its bytes.  The language
with the shortest code wins.

Texts are lower-cased, and everything between words counts as one break, so
digits, markup and punctuation don't speak for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import flat, slices, with_text

UNKNOWN = "und"
ORDER = 3
#: About so many different texts of each language are read to count contexts.
TRAIN_DOCS = 2000
#: Text whose code lengths a task holds at once, as each byte takes some bits of every language.
SLICE_BYTES = 1 << 19


@dataclass
class LanguageModel:
    """languages; the symbol of each byte; the row of the longest known context; bits per row, symbol and language."""

    languages: list[str]
    symbol: np.ndarray
    size: int
    context: np.ndarray
    bits: np.ndarray


def _letters() -> np.ndarray:
    kept = np.zeros(256, bool)
    kept[[*range(97, 123), *range(128, 256)]] = True
    return kept


def symbols(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in one array and where each text starts; each begins with ORDER breaks and ends with one."""
    pad = "\n" * ORDER
    data, rows = flat(pc.binary_join_element_wise(pad, pc.utf8_lower(pc.fill_null(texts, "")), "\n", ""))
    coded = table[data]
    keep = coded != 0
    keep[1:] |= keep[:-1]  # the first break after a word
    for i in range(ORDER):
        keep[rows[:-1] + i] = True
    return coded[keep], np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[rows]


def contexts(coded: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each coded symbol after a text's opening breaks: its context as a number, the symbol, and where texts start."""
    wide = coded.astype(np.int32)
    code = np.zeros(max(0, len(wide) - ORDER), np.int32)
    for i in range(ORDER):
        code *= size
        code += wide[i : len(code) + i]
    inside = np.ones(len(wide), bool)
    for i in range(ORDER):
        inside[starts[:-1] + i] = False
    at = inside[ORDER:]
    return code[at], wide[ORDER:][at], starts - ORDER * np.arange(len(starts))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Count contexts in about ``train_docs`` different texts of each language, chosen by a hash of the text.

    A text counts once, however many copies there are.  Rows with a null text or language are left out.  Without any row the model knows no language.
    """
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    totals = {r["lang"]: max(1, r["n"]) for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not totals:
        return LanguageModel([], np.zeros(256, np.uint8), 1, np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    share = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, min(1.0, train_docs / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    table = np.where(_letters(), np.cumsum(_letters()), 0).astype(np.uint8)
    size = int(table.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                for part in slices(batch.filter(pc.equal(batch.column("lang"), lang)), "text"):
                    code, symbol, _ = contexts(*symbols(part.column("text"), table), size)
                    grams, n = np.unique(code.astype(np.int64) * size + symbol, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    grams = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return build(sorted(totals), table, size, {k: (g["gram"].to_numpy(), g["n"].to_numpy()) for k, g in grams.groupby("lang")})


def build(languages: list[str], table: np.ndarray, size: int, grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Code lengths from the counts of all runs of ORDER + 1 symbols."""
    # Number the symbols anew, so that bytes no language uses share one.
    seen = np.unique(np.concatenate([g // size**i % size for g, _ in grams.values() for i in range(ORDER + 1)] or [np.zeros(1, np.int64)]))
    seen = np.union1d(seen, [0])
    fresh = np.full(size, len(seen), np.int64)
    fresh[seen] = np.arange(len(seen))
    n = len(seen) + 1
    runs = {}
    for lang, (g, counts) in grams.items():
        runs[lang] = (sum(fresh[g // size**i % size] * n**i for i in range(ORDER + 1)), counts)
    levels = [np.unique(np.concatenate([g // n % n**k for g, _ in runs.values()] or [np.zeros(0, np.int64)])) for k in range(ORDER + 1)]
    first = np.cumsum([0, *(len(x) for x in levels)])
    context = np.zeros(1, np.int32)
    for k in range(1, ORDER + 1):
        context = np.tile(context, n)  # by default the row of the context without its first symbol
        context[levels[k]] = first[k] + np.arange(len(levels[k]))
    bits = np.zeros((max(1, first[-1]), n, len(languages)), np.float32)
    for at, lang in enumerate(languages):
        g, counts = runs.get(lang, (np.zeros(0, np.int64), np.zeros(0)))
        shorter = np.full((1, n), 1 / n)
        for k, known in enumerate(levels):
            if k:
                shorter = shorter[np.searchsorted(levels[k - 1], known % n ** (k - 1))] if k > 1 else np.repeat(shorter, len(known), axis=0)
            seen_here = np.zeros((len(known), n))
            np.add.at(seen_here, (np.searchsorted(known, g // n % n**k), g % n), counts)
            total, distinct = seen_here.sum(axis=1, keepdims=True), (seen_here > 0).sum(axis=1, keepdims=True)
            whole = np.maximum(total + distinct, 1)
            shorter = np.where(total == 0, shorter, np.where(seen_here > 0, seen_here / whole, distinct / whole * shorter))
            bits[first[k] : first[k + 1], :, at] = -np.log2(shorter)
    return LanguageModel(languages, fresh[table].astype(np.uint8), n, context, bits)


def code_lengths(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each text in each language, and the bits of as many symbols chosen by chance."""
    code, symbol, starts = contexts(*symbols(texts, model.symbol), model.size)
    bits = model.bits.reshape(-1, len(model.languages))[model.context[code] * np.int64(model.size) + symbol]
    bits = np.concatenate([bits, np.zeros((1, bits.shape[1]), np.float32)])  # for texts without symbols at the end
    total = np.add.reduceat(bits, starts[:-1], axis=0, dtype=np.float64)
    total[np.diff(starts) == 0] = 0
    return total, np.diff(starts) * np.log2(model.size)


def has_letter(texts: pa.Array) -> np.ndarray:
    found = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
    found = found.copy()
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return found


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """(row, lang_pred, score, surprise): every row of ``docs`` as a struct, its language, and that language's share of belief.

    ``score`` is the posterior under equal priors: 2 to the minus code length,
    as a share of all languages.  Texts that are null or hold no letter, and all
    texts under a model without languages, are ``und`` with score 0.  Equal code
    lengths go to the first language in alphabetical order.  ``surprise`` is the text's
    code length in its language over that of symbols chosen by chance: from 1 on, the
    text is in none of the known languages.  It is null where the language is ``und``.
    """
    rows = docs.select(F.struct("*").alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(with_text(batch, text_col), "text", SLICE_BYTES):
                best, score, surprise = np.full(len(part), len(m.languages)), np.zeros(len(part)), np.full(len(part), np.nan)
                if m.languages:
                    bits, chance = code_lengths(part.column("text"), m)
                    known = has_letter(part.column("text"))
                    least = bits.min(axis=1, keepdims=True)
                    best = np.where(known, bits.argmin(axis=1), best)
                    score = np.where(known, 1 / np.exp2(least - bits).sum(axis=1), 0.0)
                    surprise = np.where(known, least[:, 0] / np.maximum(chance, 1), np.nan)
                new = [pa.array(names[best], pa.string()), pa.array(score), pa.array(surprise, from_pandas=True)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *new], ["row", "lang_pred", "score", "surprise"])

    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("surprise")).schema)

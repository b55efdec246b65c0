"""Quality rules for documents and for the hosts they come from.

Every document is measured and held against a few rules.  A host whose documents
mostly break one of them is itself a bad source, so its other documents go as well.  A
host with few documents says little by its own rate of failures; its rate is drawn
towards that of all hosts by a beta prior, which is fitted to how much hosts differ.

Everything is Spark SQL, without Python on the workers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.tables import Scratch

WORD = r"[^ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when it stands twice in a text.
WINDOW = 5
#: Parts that the documents of one host are spread over when verdicts are joined to them.
SALTS = 32

#: What a document fails by, from its measures.
RULES = {
    "short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * word_chars",
}
#: Rules that drop a document whatever its host is.
BASE_RULES = ("short", "repeated_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of WINDOW words that the text holds twice or more."""
    n = F.size(words)
    windows = F.slice(F.arrays_zip(*(F.slice(words, i + 1, n).alias(f"w{i}") for i in range(WINDOW))), F.lit(1), F.greatest(n - WINDOW + 1, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
        starts = _let(placed, lambda s: F.sort_array(F.array_distinct(F.flatten(twins(s)))))
        steps = lambda s: F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(_let(starts, steps), F.lit(0), lambda total, step: total + step)

    return _let(
        F.transform(windows, lambda w: F.xxhash64(w)),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0)),
    )


def measures(text: Column) -> Column:
    """A struct of counts; a null text counts as empty.

    Lines are those with a word; one is a duplicate when it equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    of_words = _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.when(F.size(w) > WINDOW, repeated_words(w)).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = _let(
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)),
        lambda s: F.struct(F.size(s).cast("long").alias("n_lines"), (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines")),
    )
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols"))


def host_of(source: Column) -> Column:
    """The host of an address in lower case; what isn't an address is a host by itself."""
    return F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), source))


def host_verdicts(measured: DataFrame, limit: float = 0.5) -> DataFrame:
    """(host, n_docs, rates, rejected): per host the shrunk share of failures of each rule.

    The prior of a rule has the mean share of all documents.  Its strength follows
    from the correlation of failures within hosts: hosts that differ no more than
    chance allows all get the mean.  A host is rejected when a rate is over ``limit`` by
    two standard deviations of its posterior, so a few documents don't condemn it.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()))
    n, docs, rates, over = F.col("n"), F.col("docs"), [], F.lit(False)
    totals = hosts.agg(
        F.sum("n").alias("docs"), F.count("*").alias("hosts"), F.sum(n * n.cast("double")).alias("squares"),
        *(F.sum(name).alias(f"{name}_all") for name in RULES),
        *(F.sum(F.col(name) * F.col(name) / n).alias(f"{name}_spread") for name in RULES),
    )
    for name in RULES:
        mean = F.col(f"{name}_all") / docs
        chance, within = mean * (1 - mean), F.col("hosts") - 1
        between = F.col(f"{name}_spread") - docs * mean * mean
        room = chance * (docs - F.col("squares") / docs - within)
        correlation = F.when(room > 0, F.least(F.greatest((between - within * chance) / room, F.lit(1e-9)), F.lit(1.0))).otherwise(1e-9)
        strength = 1 / correlation - 1
        rate = (F.col(name) + strength * mean) / (n + strength)
        rates.append(rate.alias(name))
        over = over | (rate - 2 * F.sqrt(rate * (1 - rate) / (n + strength + 1)) > limit)
    # The totals are one row.
    return hosts.crossJoin(F.broadcast(totals)).select("host", n.alias("n_docs"), F.struct(*rates).alias("rates"), over.alias("rejected"))


def judge(docs: DataFrame, host: Column, keep: list[str], text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """(row, host, the measures, base_failed, host_rejected, kept) for every document, ``row`` holding the ``keep`` columns.

    A document is kept unless it fails a base rule or its host is rejected.  Documents
    without a host are judged by themselves.  Repeated rows all count and all stay.
    """
    rows = docs.select(F.struct(*keep).alias("row"), host.alias("host"), measures(F.col(text_col).cast("string")).alias("m"))
    measured = Scratch(docs.sparkSession, "quality").keep(rows.select("row", "host", "m.words.*", "m.lines.*", "m.n_symbols"))
    verdicts = host_verdicts(measured, limit).select("host", F.col("rejected").alias("host_rejected"))
    # One host may have a third of the documents: its verdict is repeated, so that they can be joined in parts.
    salted = measured.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
    spread = verdicts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = salted.join(spread, ["host", "salt"], "left").drop("salt")
    failed = F.expr(" or ".join(RULES[name] for name in BASE_RULES))
    judged = found.withColumns({"host_rejected": F.coalesce("host_rejected", F.lit(False)), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")).select("row", "host", *measured.columns[2:], "base_failed", "host_rejected", "kept")

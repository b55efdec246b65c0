"""Personal data in texts and the words that give it away, with DataFrame functions only.

Four patterns find mail addresses, IP addresses, payment cards and phone
numbers.  Each is a protected entity.  Other words may reveal it even when it is
taken out: how strongly a term does so is its pointwise mutual information with
the entity, from the numbers of distinct texts in the whole corpus that hold
either or both, as a share of the entity's own information content.  A term at
share 1 stands in texts with that entity and in no other.  As any rare word of a
text would do so by chance, a term needs evidence: it stands close to the
entity, or in two or more texts with it.  Terms above one threshold are
generalised, terms above a higher one removed, wherever they stand in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.spans import SPANS, matches, redacted, spans
from tabstudy.llm.tables import Scratch

_LOCAL = "[A-Za-z0-9._%+-]"
#: A run of mail characters is tried once, from its start or from the end of the match before.
EMAIL = rf"(?={_LOCAL})(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: Only whole runs of digits with single separators, and only those with enough digits.
CARD = r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BASE_KINDS = ["email", "ip", "card", "phone"]
GENERALISED, REMOVED = "hint", "giveaway"
KINDS = [*BASE_KINDS, GENERALISED, REMOVED]

#: Share of an entity's information that a term may reveal before it is generalised, and before it is removed.
GENERALISE_AT, REMOVE_AT = 0.8, 0.95

#: Characters between a term and an entity that make them close.
CLOSE = 40
#: Texts that a term further away must share with the entity.
SHARED = 2

_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = _LETTER + "++"
#: A short piece of text whose end cuts through no word.
PIECE = rf"[\s\S]{{1,100}}{_LETTER}*+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """16 to 19 digits whose check digit is right."""
    d = F.reverse(_digits(value))
    doubled = lambda i: F.substring(d, i, F.lit(1)).cast("int") * (2 - i % 2)
    total = F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda s, i: s + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return F.when(F.length(d).between(16, 19), total % 10 == 0).otherwise(False)


def is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def base_spans(text: Column) -> Column:
    return F.concat(
        spans(text, "email", EMAIL),
        spans(text, "ip", IP, is_ip),
        spans(text, "card", CARD, passes_luhn),
        spans(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    )


def _entities(found: Column) -> Column:
    """The entities of spans with their places; the same entity is equal however it is written."""
    plain = lambda s: F.when(s["kind"] == "email", F.lower(s["value"])).otherwise(F.regexp_replace(s["value"], "[ ()-]", ""))
    return F.transform(found, lambda s: F.struct(F.xxhash64(s["kind"], plain(s)).alias("entity"), s["start"].alias("from"), s["end"].alias("to")))


def _texts_of(column: str) -> list[Column]:
    """Aggregates that are equal for groups that hold the same distinct texts."""
    return [F.count("*").alias(f"n_{column}"), *(F.bit_xor(F.xxhash64(F.lit(seed), "text")).alias(f"{column}_texts{seed}") for seed in (1, 2))]


def placed_words(texts: DataFrame) -> DataFrame:
    """Every word of ``text`` as ``term``, with its ``start`` and ``value``, beside the other columns."""
    # Short pieces keep the running sums of places short.
    pieces = F.aggregate(
        F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<at:bigint,piece:string>>").alias("all")),
        lambda s, p: F.struct((s["at"] + F.length(p)).alias("at"), F.concat(s["all"], F.array(F.struct(s["at"].alias("at"), p.alias("piece")))).alias("all")),
        lambda s: s["all"],
    )
    others = [c for c in texts.columns if c != "text"]
    cut = texts.select(*others, F.explode(pieces).alias("p")).select(*others, "p.at", F.explode(matches(F.col("p.piece"), WORD)).alias("w"))
    return cut.select(*others, F.lower("w.value").alias("term"), (F.col("at") + F.col("w.start")).alias("start"), "w.value")


def share(n: int, n_both: Column) -> Column:
    """log(p(term | entity) / p(term)) / -log(p(entity)), from numbers of texts; null for an entity that all texts hold."""
    return F.when(F.col("n_entity") < n, 1 - F.log(F.col("n_term") / n_both) / F.log(F.lit(float(n)) / F.col("n_entity")))


def close_terms(words: DataFrame, spots: DataFrame) -> DataFrame:
    """(term, entity, n_both): in how many texts a word stands close to an entity.

    Both are dealt into stretches of text, so each word only meets the entities around it.
    """
    stretch = lambda c: F.floor(c / CLOSE)
    around = spots.withColumn("stretch", F.explode(F.sequence(stretch(F.col("from") - CLOSE), stretch(F.col("to") + CLOSE))))
    close = (F.col("start") < F.col("to") + CLOSE) & (F.col("start") + F.length("value") > F.col("from") - CLOSE)
    met = words.withColumn("stretch", stretch(F.col("start"))).join(around, ["text", "stretch"]).where(close)
    return met.select("term", "entity", "text").distinct().groupBy("term", "entity").agg(F.count("*").alias("n_both"))


def shared_terms(words: DataFrame, held: DataFrame, n: int, at_least: float) -> DataFrame:
    """(term, share): words that stand in several texts with an entity, and reveal it to a share of ``at_least``.

    ``words`` has (text, term, n_term), ``held`` has (text, entity).  Entities in
    the same texts are judged as one, and so are words in the same texts, so a
    list of very many addresses costs no more than its length.
    """
    held = held.join(held.groupBy("entity").agg(*_texts_of("entity")).where(F.col("n_entity") >= SHARED), "entity")
    entities = held.select("text", "n_entity", "entity_texts1", "entity_texts2").distinct()
    words = words.where(F.col("n_term") >= SHARED).join(entities.select("text").distinct(), "text", "left_semi")
    sets = words.groupBy("term", "n_term").agg(*_texts_of("here"))
    alike = ["n_term", "n_here", "here_texts1", "here_texts2"]
    both = (
        words.join(sets, ["term", "n_term"])
        .select("text", *alike)
        .distinct()
        .join(entities, "text")
        # A term that would fall short even if it stood in all texts of the entity is left out before pairs are counted.
        .where(share(n, F.least("n_term", "n_entity")) >= at_least)
        .groupBy(*alike, "n_entity", "entity_texts1", "entity_texts2")
        .agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") >= SHARED)
    )
    best = both.groupBy(*alike).agg(F.max(share(n, F.col("n_both"))).alias("share")).where(F.col("share") >= at_least)
    return sets.join(best, alike).select("term", "share")


def find_personal_data(
    docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT
) -> DataFrame:
    """(row, spans): the ``keep`` columns of every row as a struct (default: all), and the personal data in its text.

    Spans have the four base kinds, ``hint`` for terms to generalise and
    ``giveaway`` for terms to remove.  Null texts are empty.  An entity that
    all texts of a corpus hold has no information, and no term reveals it.
    """
    scratch = Scratch(docs.sparkSession, "personal_data")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(c) for c in keep or docs.columns)).alias("row"), text.alias("body"))
    same = F.xxhash64("body").alias("text")
    found = rows.select("row", same, "body", base_spans(F.col("body")).alias("spans"))
    found = scratch.keep(found.withColumn("body", F.when(F.size("spans") > 0, F.col("body"))))
    kept = found.select("row", "text", "spans")
    stating = found.where("body is not null").dropDuplicates(["text"])
    spots = scratch.keep(stating.select("text", F.explode(_entities(F.col("spans"))).alias("e")).select("text", "e.*"))
    if spots.isEmpty():
        return kept.select("row", "spans")

    terms = F.array_distinct(F.transform(F.regexp_extract_all("body", F.lit(WORD), F.lit(0)), F.lower))
    lists = scratch.keep(rows.select(same, terms.alias("terms")).groupBy("text").agg(F.first("terms").alias("terms")))
    n = lists.count()
    words = lists.select("text", F.explode("terms").alias("term"))
    counts = scratch.keep(words.groupBy("term").agg(F.count("*").alias("n_term")))
    held = spots.select("text", "entity").distinct()
    close = close_terms(placed_words(stating.select(F.col("text").alias("same"), F.col("body").alias("text"))).withColumnRenamed("same", "text"), spots)
    close = close.join(counts, "term").join(held.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity")
    near = words.join(held.select("text").distinct(), "text", "left_semi").join(counts, "term")
    revealing = close.select("term", share(n, F.col("n_both")).alias("share")).unionByName(shared_terms(near, held, n, generalise_at))
    kind = F.when(F.max("share") >= remove_at, REMOVED).otherwise(GENERALISED).alias("kind")
    revealing = scratch.keep(revealing.where(F.col("share") >= generalise_at).groupBy("term").agg(kind))

    # Words are placed only in texts that hold one of the terms.
    marked = scratch.keep(words.join(revealing, "term"))
    bodies = rows.select(same, "body").join(marked.select("text").distinct(), "text", "left_semi").dropDuplicates(["text"])
    places = placed_words(bodies.select(F.col("text").alias("same"), F.col("body").alias("text"))).withColumnRenamed("same", "text")
    more = (
        places.join(marked, ["text", "term"])
        .select("text", F.struct("kind", "start", (F.col("start") + F.length("value")).alias("end"), "value").alias("s"))
        .groupBy("text")
        .agg(F.collect_list("s").cast(SPANS).alias("more"))
    )
    apart = lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    more = kept.join(more, "text", "left").withColumn("more", F.coalesce("more", F.array().cast(SPANS)))
    return more.select("row", F.concat("spans", F.filter("more", apart)).alias("spans"))


def sanitised(text: Column, found: Column) -> Column:
    """The text with entities and hints replaced by their kind, and giveaways removed."""
    return redacted(text, found, F.create_map(F.lit(REMOVED), F.lit("")))

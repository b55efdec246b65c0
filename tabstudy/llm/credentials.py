"""Secrets in texts, with DataFrame functions only.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Any other long string of letters, digits and signs is a candidate: the
Shannon entropy of a window that slides over it is kept up from the counts of
the characters that enter and leave, and a window above the threshold of the
string's character class makes it a secret, unless an allow-list pattern says
what it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.spans import SPANS, matches, spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "entropy"]

WINDOW = 20
#: Per character class, first match wins: its pattern, and the bits per character from which a window counts as random.
#: Of random windows of the class's alphabet (16, 36 and 62 characters), 99 in 100 reach them.
CLASSES = [("[0-9a-fA-F]+", 2.9), ("[0-9a-z]+=*|[0-9A-Z]+=*", 3.4), (".*", 3.64)]
#: Letters that can't be joined words: seven consonants of one case in a row, or twice a small letter alone between capitals.
UNREADABLE = r".*(?:[bcdfghjklmnpqrstvwxz]{7}|[BCDFGHJKLMNPQRSTVWXZ]{7})|.*[A-Z][a-z][A-Z].*[A-Z][a-z][A-Z]"
#: Strings that look random but aren't secret: joined words without digits, numbers, UUIDs, and paths or names of joined words.
ALLOWED = [
    rf"(?!{UNREADABLE})[A-Za-z/_=-]+",
    r"[0-9/_=-]+",
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    rf"(?!{UNREADABLE})/?+(?:[A-Za-z]{{2,}}+[0-9]{{0,4}}+[/_-]){{2,}}+(?:[A-Za-z]{{2,}}+[0-9]{{0,4}}+)?+",
]
_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any window of a candidate; shorter values are one window."""
    signs = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_SIGNS), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), window), signs), F.lit(1), F.length(value))
    steps = F.zip_with(signs, leaving, lambda a, b: F.struct(a.alias("come"), b.alias("go")))
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)  # n log n

    def slide(s: Column, x: Column) -> Column:
        come, go = F.get(s["counts"], x["come"]), F.get(s["counts"], x["go"])
        same = x["come"] == x["go"]
        total = F.when(same, s["total"]).otherwise(
            s["total"] + weight(come + 1) - weight(come) + F.when(x["go"] > 0, weight(go - 1) - weight(go)).otherwise(0.0)
        )
        counts = F.when(same, s["counts"]).otherwise(
            F.transform(s["counts"], lambda n, k: n + (k == x["come"]).cast("int") - ((k == x["go"]) & (x["go"] > 0)).cast("int"))
        )
        at = s["at"] + 1
        least = F.when(at > window, F.least(s["least"], total)).otherwise(total)
        return F.struct(at.alias("at"), counts.alias("counts"), total.alias("total"), least.alias("least"))

    def entropy(s: Column) -> Column:
        width = F.least(s["at"], F.lit(window)).cast("double")
        return F.log2(width) - s["least"] / width

    start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(_SIGNS) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("least"))
    return F.aggregate(steps, start, slide, entropy)


def is_random(value: Column) -> Column:
    allowed = value.rlike("^(?:" + "|".join(f"(?:{a})" for a in ALLOWED) + ")$")
    threshold = F.coalesce(*(F.when(value.rlike(f"^(?:{p})$"), F.lit(t)) for p, t in CLASSES))
    return F.when(allowed, False).otherwise(highest_entropy(value) >= threshold)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, spans): every row of ``docs`` as a struct, and the secrets in its text.

    Entropy spans that overlap a pattern's span are left out, as that one
    already covers the secret.  Null texts are empty.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    base = F.concat(
        spans(text, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 6),
        spans(text, "access", ACCESS),
        spans(text, "hex", HEX),
    )
    found = rows.select("row", base.alias("base"), matches(text, CANDIDATE).alias("candidates"))
    fresh = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])) & is_random(c["value"]))
    more = F.transform(fresh, lambda c: F.struct(F.lit("entropy").alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value")))
    return found.select("row", F.concat("base", more).cast(SPANS).alias("spans"))

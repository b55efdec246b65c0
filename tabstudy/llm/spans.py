"""Pattern matches with their places, as Spark SQL expressions.

Places count characters (code points) from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:bigint,end:bigint,value:string>>"
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches of a pattern from the left: start, end and value.

    Places come from the lengths of the matches and of the texts between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = lambda s, m: s["at"] + F.length(m["gap"])
    end = lambda s, m: start(s, m) + F.length(m["value"])
    placed = F.aggregate(
        F.zip_with(gaps, found, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(MATCHES).alias("all")),
        lambda s, m: F.struct(
            end(s, m).alias("at"),
            F.concat(s["all"], F.array(F.struct(start(s, m).alias("start"), end(s, m).alias("end"), m["value"].alias("value")))).alias("all"),
        ),
        lambda s: s["all"],
    )
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(MATCHES))


def spans(text: Column, kind: str, pattern: str, keep=None) -> Column:
    """Matches as spans of one kind; ``keep`` tests a match's value."""
    found = matches(text, pattern)
    if keep is not None:
        found = F.filter(found, lambda m: keep(m["value"]))
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def ordered(all_spans: Column, kinds: list[str], start_first: bool) -> Column:
    """Spans by kind, as listed, and start, or by start and then kind."""
    kind = lambda s: F.array_position(F.lit(kinds), s["kind"]).alias("k")
    keys = (lambda s: [s["start"].alias("s"), kind(s)]) if start_first else (lambda s: [kind(s), s["start"].alias("s")])
    return F.transform(F.array_sort(F.transform(all_spans, lambda s: F.struct(*keys(s), s["end"].alias("e"), s.alias("span")))), lambda x: x["span"])


def of_kinds(all_spans: Column, kinds: list[str]) -> Column:
    return F.filter(all_spans, lambda s: s["kind"].isin(kinds))


def written(all_spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(all_spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, all_spans: Column, by: Column | None = None) -> Column:
    """The text with every span replaced by its kind in angle brackets, or by a map from kind to text.

    Of overlapping spans, the first in order of place gives the replacement for all.
    """
    label = (lambda s: F.coalesce(by[s["kind"]], F.concat(F.lit("<"), s["kind"], F.lit(">")))) if by is not None else (lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">")))
    by_place = F.array_sort(F.transform(all_spans, lambda s: F.struct(s["start"].alias("a"), s["end"].alias("b"), label(s).alias("label"))))
    cut = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    done = F.aggregate(
        by_place,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["b"]).alias("at"),
            F.when(x["a"] < s["at"], s["parts"]).otherwise(F.concat(s["parts"], F.array(cut(s["at"], x["a"]), x["label"]))).alias("parts"),
        ),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text))),
    )
    return F.when(F.size(all_spans) == 0, text).otherwise(done)

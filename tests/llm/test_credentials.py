import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tabstudy.llm import credentials, spans


def slow_spans(text):
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.I | re.A):
        if len(m[2]) >= 6:
            found.append(("assign", *m.span()))
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


def test_patterns_match_plain_regex(spark):
    rng = random.Random(8)
    # Made-up credentials, whole and broken.
    parts = ["password", "Token", "api_key", "secret", "=", ":", " ", '"', "'", "abc", "AKIA", "0F9E8D7C6B5A4B3C2D", "12ab34cd56ef", "é", ".", "\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)] + [None, "", "secret=token:abcdef", "a" * 30000, "token " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    got = {r["row"]["doc_id"]: r["spans"] for r in credentials.find_secrets(docs).collect()}
    for i, t in enumerate(texts):
        base = sorted((s["kind"], s["start"], s["end"]) for s in got[i] if s["kind"] in credentials.BASE_KINDS)
        assert base == slow_spans(t), t
        assert all(s["value"] == t[s["start"] : s["end"]] for s in got[i])


def slow_entropy(v, w):
    def bits(x):
        return -sum(n / len(x) * math.log2(n / len(x)) for n in Counter(x).values())

    return max(bits(v[i : i + w]) for i in range(max(1, len(v) - w + 1)))


def test_entropy_matches_full_counts(spark):
    rng = random.Random(9)
    values = ["".join(rng.choices("abcXYZ019+/_-=", k=n)) for n in (1, 5, 19, 20, 21, 60, 90)] + ["a" * 40]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", credentials.highest_entropy(F.col("v")).alias("h")).collect():
        assert abs(r["h"] - slow_entropy(r["v"], 20)) < 1e-9


def test_random_strings_and_allowed_ones(spark):
    # A made-up key, and strings that only look like one.
    key = "q7Rz-K2mVx9LpT4bWn8YcD3f"
    texts = [f"use {key} now", "id 123e4567-e89b-12d3-a456-426614174000", "internationalisation_of_things", "2024-01-01-2024-02-02-2024"]
    got = credentials.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [[(s["kind"], s["value"]) for s in r["spans"]] for r in got.collect()] == [[("entropy", key)], [], [], []]
    hidden = got.select(spans.redacted(F.col("row.text"), F.col("spans")).alias("t")).first()["t"]
    assert hidden == "use <entropy> now"
    assert got.limit(0).count() == 0


def test_random_strings_of_every_alphabet(spark):
    # Made-up tokens, each with a digit and a letter that is no hex digit.
    rng = random.Random(11)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for signs in (lower + digits, upper + digits, lower + upper + digits):
        texts = [("z7" if signs[0] == "a" else "Z7") + "".join(rng.choices(signs, k=18)) for _ in range(500)]
        got = credentials.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
        assert got.where(F.size("spans") == 0).count() <= 15


def test_tokens_of_letters_only(spark):
    # Made-up tokens without a digit are found; joined words are not.
    rng = random.Random(12)
    lower = "abcdefghijklmnopqrstuvwxyz"
    for signs, missed in ((lower, 120), (lower + lower.upper(), 50)):
        texts = ["".join(rng.choices(signs, k=40)) for _ in range(500)]
        got = credentials.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
        assert got.where(F.size("spans") == 0).count() <= missed
    words = ["getElementsByTagNameAndClassName", "Rechtsschutzversicherungsgesellschaften", "XMLHttpRequestEventTarget", "/usr/share/common-licenses/apache", "anticonstitutionnellement"]
    got = credentials.find_secrets(spark.createDataFrame([(t,) for t in words], "text string"))
    assert got.where(F.size("spans") > 0).count() == 0


def test_long_candidates(spark):
    # Made-up strings: random without signs, and one of many characters.
    rng = random.Random(10)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = ["x" + "".join(rng.choices(signs, k=39)), "x" + "".join(rng.choices(signs, k=200_000)), "w" * 60 + "12345", "usr/lib/python3/site-packages/module2"]
    got = credentials.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[(s["kind"], s["end"]) for s in r["spans"]] for r in got] == [[("entropy", 40)], [("entropy", 200_001)], [], []]

import math
import random

import numpy as np
import pyarrow as pa

from tabstudy.llm import language

# Made-up languages: each draws its words from syllables of its own, with some in common.
SYLLABLES = {"aa": ["the", "in", "ou", "er"], "bb": ["le", "é", "ou", "tre"], "cc": ["sch", "ü", "in", "er"]}


def text(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def slow_bits(line, train):
    """Code length with plain dictionaries; both arguments are symbol sequences with opening breaks."""
    counts = {}
    for s in train:
        for i in range(language.ORDER, len(s)):
            for k in range(language.ORDER + 1):
                at = counts.setdefault(tuple(s[i - k : i]), {})
                at[s[i]] = at.get(s[i], 0) + 1
    return counts


def test_code_length_matches_dictionaries(spark):
    rng = random.Random(2)
    rows = [(lang, text(lang, 30, rng)) for lang in SYLLABLES for _ in range(5)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    probes = [text("bb", 12, rng), "Ünder 12 the!", "ж", ""]
    got, chance = language.code_lengths(pa.array(probes), model)
    assert chance[0] > chance[2] > 0
    coded = lambda t: language.symbols(pa.array([t]), model.symbol)[0].tolist()
    for at, lang in enumerate(model.languages):
        counts = slow_bits(None, [coded(t) for k, t in rows if k == lang])
        for p, t in enumerate(probes):
            s, total = coded(t), 0.0
            for i in range(language.ORDER, len(s)):
                for k in range(language.ORDER, -1, -1):
                    seen = counts.get(tuple(s[i - k : i]))
                    if seen and s[i] in seen:
                        total -= math.log2(seen[s[i]] / (sum(seen.values()) + len(seen)))
                        break
                    if seen:
                        total -= math.log2(len(seen) / (sum(seen.values()) + len(seen)))
                else:
                    total += math.log2(model.size)
            assert abs(total - got[p, at]) < 1e-3 * max(1, total)


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    make = lambda n: [(lang, text(lang, rng.randint(5, 40), rng)) for lang in SYLLABLES for _ in range(n)]
    schema = "lang string, text string"
    model = language.train(spark.createDataFrame(make(80), schema))
    got = language.identify(spark.createDataFrame(make(100), schema), model).select("row.lang", "lang_pred", "score").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    assert all(0 < r["score"] <= 1 for r in got)


def test_odd_rows(spark):
    schema = "lang string, text string, score string"
    docs = spark.createDataFrame([("aa", "the in", "x"), (None, "é", "y"), ("bb", None, None), (None, "", None), (None, " 12 €!", None)], schema)
    model = language.train(docs)
    got = [(r["lang_pred"], r["row"]["score"]) for r in language.identify(docs, model).collect()]
    assert got == [("aa", "x"), ("aa", "y"), ("und", None), ("und", None), ("und", None)]
    nothing = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0

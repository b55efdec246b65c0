import random
import re

from tabstudy.llm import licenses


def slow_places(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for label, phrase in licenses.PHRASES.items():
        p = phrase.split()
        found += [(label, i) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def test_places_match_brute_force(spark):
    rng = random.Random(6)
    parts = ["cc", "by", "CC", "ccc", "general", "Public", "license", "all", "rights", "reserved", "é", "by-", "byé"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", "", " €"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "all rights", "reserved", "cc", "by", "CC BY", "all\n\nrights ... reserved"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int").coalesce(2)
    got = {r["doc_id"]: r for r in licenses.scan(docs).select("row.doc_id", "n_words", "places").collect()}
    for i, t in enumerate(texts):
        assert (got[i]["n_words"], sorted((p["label"], p["word"]) for p in got[i]["places"])) == slow_places(t), t


def test_edited_notices(spark):
    rng = random.Random(7)
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = []
    for _ in range(40):
        t = list(notice)
        for _ in range(3):
            at = rng.randrange(len(t))
            t[at : at + 1] = rng.choice([[], ["q"], [t[at], "q"]])
        texts.append("Ünrelated words before. " + "".join(t) + ". And after.")
    docs = spark.createDataFrame([(t,) for t in [*texts, "Permission to land is hereby given.", "Licence to sell by the sea"]], "text string")
    got = licenses.scan(docs).collect()
    for r in got[:-2]:
        span = next(s for s in r["spans"] if s["label"] == "mit")
        assert 0 <= span["edits"] <= 6 and abs(span["start"] - 24) <= 4
        assert abs(span["end"] - r["row"]["text"].index(". And after")) <= 4
    assert not got[-1]["spans"] and not got[-2]["spans"]


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "text string")).count() == 0


def test_an_edited_notice_beside_an_exact_one(spark):
    text = "licensed undr the apache licence version, licensed under the apache license version"
    spans = licenses.scan(spark.createDataFrame([(text,)], "text string")).first()["spans"]
    found = sorted((s["start"], s["edits"]) for s in spans if s["label"] == "apache")
    assert found == [(0, 2), (42, 0)]


def test_notices_wrapped_in_indented_comments(spark):
    texts = []
    for notice in licenses.NOTICES.values():
        words = notice.split()
        texts.append("é: " + " ".join(words[:2]) + "\n" + " " * 40 + " * " + " ".join(words[2:]) + ".")
    got = licenses.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for label, r in zip(licenses.NOTICES, got):
        assert (label, 3, len(r["row"]["text"]) - 1, 0) in [tuple(s) for s in r["spans"]]


def test_phrases_that_overlap(spark):
    docs = spark.createDataFrame([("a b a b a",)], "text string")
    places = licenses.scan(docs, phrases={"x": "a b a"}, notices={}).first()["places"]
    assert [p["word"] for p in places] == [0, 2]

import hashlib
import random
import re

import numpy as np

from tabstudy.llm import infill, queries


def slow_example(key, text):
    """The example of one text by plain string work."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", p, m, f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", p, m, f"<P>{p}<S>{s}<M>{m}"


def made_up_texts():
    rng = random.Random(1)
    line = lambda: "é語𝄞ab <" * rng.choice([0, 1, 3, 400])
    texts = ["\n".join(line() for _ in range(rng.randint(1, 60))) + rng.choice(["", "\n", "\n\n"]) for _ in range(120)]
    return texts + [None, "", "\n", "no line end", "a<P>b\nc", "<S", "<M\n>", "\r\n\r\n", "x" * 300_000 + "\n" + "y\n" * 5000]


def test_equals_plain_string_work(spark, scratch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    got = {r["row"]["doc_id"]: r for r in infill.fill_in_middle(docs.repartition(3)).collect()}
    want = {i: slow_example(i, t) for i, t in enumerate(texts)}
    assert {i: tuple(r)[1:] for i, r in got.items()} == want
    docs.write.parquet(f"{scratch}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    size = lambda t: None if t is None else len(t)
    for r in queries.fill_in_middle_examples(spark, scratch).collect():
        n, form, p, m, out = want[r["doc_id"]]
        assert tuple(r)[1:] == (n, form, size(p), size(m), digest(out), digest(texts[r["doc_id"]] or ""))


def test_index_gives_every_offset():
    rng = np.random.default_rng(2)
    for steps in (np.ones(5000), rng.integers(0, 3000, 4000), rng.pareto(1, 3000) * 50, np.zeros(0), np.zeros(1)):
        offsets = np.cumsum(steps).astype(np.int64)
        index = infill.RankIndex.fit(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(infill.RankIndex.fit(np.arange(100_000) * 40).first) == 1


def test_rates_and_odd_rows(spark):
    schema = "doc_id long, text string"
    assert infill.fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, "a\nb"), (1, "a\nb")], schema)
    got = [tuple(r)[1:] for r in infill.fill_in_middle(docs).collect()]
    assert len(got) == 4 and len(set(got)) <= 2
    assert {r["form"] for r in infill.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {r["form"] for r in infill.fill_in_middle(docs, spm_rate=100).collect()} == {"spm"}

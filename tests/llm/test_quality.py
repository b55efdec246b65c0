import random
import re

from pyspark.sql import functions as F

from tabstudy.llm import quality, queries


def slow_measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed by plain Python."""
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_python(spark, scratch):
    rng = random.Random(4)
    words = ["ab", "é𝄞", "#", "<x>", "c|d", "e"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t\r\n"]) for _ in range(rng.choice([4, 5, 6, 30, 200]))) for _ in range(150)]
    texts += [" ".join(f"w{i}" for i in range(30_000)) + " w1 w2 w3 w4 w5", None, "", "\n\n", "a a a a a a", "a a a a a"]
    docs = spark.createDataFrame([(i, t, f"http://Host{i % 3}.org/{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.document_quality(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if i == 150:
            assert tuple(got[i])[1:7] == (30_005, len(text) - 30_004, 0, 0, 10, False)
        else:
            assert tuple(got[i])[1:7] == slow_measures(text), text
        assert got[i]["host"] == f"host{i % 3}.org"


def measured(spark, hosts):
    """Documents of each host as (host, all, of them too short)."""
    rows = [(h, i, 5 if i < short else 100) for h, n, short in hosts for i in range(n)]
    found = spark.createDataFrame(rows, "host string, row int, n_words long")
    return found.withColumns({c: F.lit(0) for c in ("n_repeat_words", "n_dup_lines", "n_symbols")} | {c: F.lit(9) for c in ("n_lines", "word_chars")})


def test_small_hosts_are_drawn_to_the_mean(spark):
    hosts = [(f"good{i}", 40, i % 3) for i in range(30)] + [("bad", 200, 190), ("one", 1, 1), (None, 5, 5)]
    got = {r["host"]: r for r in quality.host_verdicts(measured(spark, hosts)).collect()}
    assert {h for h, r in got.items() if r["rejected"]} == {"bad"}
    assert got["bad"]["rates"]["short"] > 0.9 > got["one"]["rates"]["short"] > got["good0"]["rates"]["short"]
    # Hosts that differ by chance only all get the mean.
    alike = quality.host_verdicts(measured(spark, [("a", 50, 25), ("b", 50, 25), ("c", 2, 1)])).collect()
    assert all(abs(r["rates"]["short"] - 0.5) < 1e-6 for r in alike)


def test_a_bad_host_takes_its_documents_along(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(i, "too short", "bad", 1) for i in range(60)] + [(100, text, "bad", 1), (101, text, "good", 1), (101, text, "good", 1), (102, text, None, 1), (None, None, None, None)]
    rows += [(200 + i, text, f"good{i % 9}", 1) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, kept int")
    got = quality.judge(docs, F.col("host"), keep=["doc_id", "kept"])
    assert got.count() == len(rows)
    assert {r["row"]["doc_id"] for r in got.where("kept and row.doc_id < 200").collect()} == {101, 102}
    assert quality.judge(docs.limit(0), F.col("host"), keep=["doc_id"]).count() == 0

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabstudy.llm import queries, segment

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def small_vocabulary():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b" ab"] + [bytes([i]) for i in range(256)]
    weights = [-1.0, -1.5, -2.0, -1.2, -2.2, -0.7, -1.1] + [-25.0] * 256
    return segment.Vocabulary(tuple(pieces), tuple(weights), tuple(range(7, 263)))


def all_cuts(data, v):
    """Every cut without byte pieces, with its probability."""
    found = []

    def go(rest, cut, w):
        if not rest:
            found.append((tuple(cut), w))
        for i in range(7):
            if rest.startswith(v.pieces[i]):
                go(rest[len(v.pieces[i]) :], [*cut, i], w + v.weights[i])

    go(data, [], 0.0)
    total = np.logaddexp.reduce([w for _, w in found])
    return {c: w - total for c, w in found}


@pytest.mark.parametrize("ahead", [1, 48])
def test_first_two_draws_follow_the_exact_distribution(monkeypatch, ahead):
    monkeypatch.setattr(segment, "AHEAD", ahead)
    v, text, n = small_vocabulary(), "abab b", 20000
    exact = all_cuts(b" abab b", v)
    cuts = segment.sample_slice(pa.array([text] * n), np.arange(n, dtype=np.uint64), v, 2, 1.0)
    first, second = Counter(tuple(c[0][0]) for c in cuts), Counter(tuple(c[1][0]) for c in cuts)
    assert all(tuple(c[0][0]) != tuple(c[1][0]) for c in cuts)
    for cut, log_p in exact.items():
        p = math.exp(log_p)
        assert abs(first[cut] / n - p) < 5 * math.sqrt(p / n) + 1e-3
        then = sum(math.exp(q) * p / (1 - math.exp(q)) for c, q in exact.items() if c != cut)
        assert abs(second[cut] / n - then) < 5 * math.sqrt(then / n) + 1e-3
    for pieces, log_p, inclusion in cuts[0]:
        assert abs(log_p - exact[tuple(pieces)]) < 1e-4 and inclusion <= 0


def test_inclusion_scores_give_unbiased_sums():
    v, n = small_vocabulary(), 20000
    cuts = segment.sample_slice(pa.array(["abab b"] * n), np.arange(n, dtype=np.uint64), v, 3, 1.0)
    # The mean number of pieces, from weighted samples and from the exact distribution.
    got = np.mean([sum(math.exp(p - q) * len(c) for c, p, q in cut) for cut in cuts])
    want = sum(math.exp(p) * len(c) for c, p in all_cuts(b" abab b", v).items())
    assert abs(got - want) < 0.05 * want


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the tokenizer files")
def test_round_trip(spark):
    v = segment.load_vocabulary(MODEL)
    texts = ["Hello world", "", None, " ", "  two  spaces ", "tab\tand\nline", "Ünïcödé 漢字 😀 ▁ <s>", "x" * 5000, "the " * 4000, "a"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    rows = segment.encode(docs, v, k=3).select("row.doc_id", "sample", "pieces", "log_probability")
    got = segment.decode(rows, v).collect()
    by_doc = {}
    for r in got:
        assert r["text"] == (texts[r["row"]["doc_id"]] or "")
        by_doc.setdefault(r["row"]["doc_id"], []).append(tuple(r["row"]["pieces"]))
    assert all(len(set(c)) == len(c) for c in by_doc.values())
    assert {i: len(c) for i, c in by_doc.items()} == {i: 1 if not t else 3 for i, t in enumerate(texts)} | {3: len(by_doc[3]), 9: len(by_doc[9])}
    again = segment.encode(docs.repartition(3), v, k=3).select("row.doc_id", "sample", "pieces", "log_probability")
    assert {(r[0], r[1], tuple(r[2])) for r in again.collect()} == {(r[0], r[1], tuple(r[2])) for r in rows.collect()}
    assert segment.encode(docs.limit(0), v).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_query_returns_digests_of_the_same_texts(spark, scratch):
    texts = ["Two words", " spaces  stay ", "é𝄞\n\tж", "", None, "long " * 30_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {(r["doc_id"], r["decoded_sha256"]) for r in queries.sampled_segmentations(spark, scratch).collect()}
    assert got == {(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}

import random

import pytest
import xxhash

from tabstudy.llm import simhash
from tabstudy.llm.tables import Scratch


def slow_fingerprint(text, k=3):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, bits):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_matches_brute_force(spark):
    # Made-up word sequences, some of them near copies.
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(40)]
    texts += [t + " Extra" for t in texts[:20]] + texts[:5] + [None, "", " \t\n", "One", "one", "one two three four"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    fps = [slow_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == fps
    label = slow_components(sorted(set(fps)), 2)
    first = {}
    for i, f in enumerate(fps):
        first.setdefault(label[f], i)
    assert [got[i]["component_id"] for i in range(len(texts))] == [first[label[f]] for f in fps]


@pytest.mark.parametrize("leaf", [4, 2048])
def test_split_nodes_lose_no_link(spark, leaf):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)}
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fp long")
    scratch = Scratch(spark, "test")
    links = simhash.link(df, 2, scratch, leaf).collect()
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in links:
        a, b = r["a"] % (1 << 64), r["b"] % (1 << 64)
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: root(v) for v in values} == slow_components(sorted(values), 2)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "only nulls know this one")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [("1", "1"), ("1", "1"), ("None", "1"), ("None", "None")]

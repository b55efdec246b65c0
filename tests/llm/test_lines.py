import random

from tabstudy.llm import lines


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def slow_dedup(texts):
    seen, out = [], []
    for t in texts:
        if t is None:
            out.append(None)
            continue
        kept = []
        for line in t.split("\n"):
            w = line.split()
            again = any(w == s or (max(len(w), len(s)) >= 5 and slow_distance(w, s) <= 1) for s in seen)
            if not w or not again:
                kept.append(line)
            if w:
                seen.append(w)
        out.append("\n".join(kept))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    vocabulary = ["a", "b", "é", "longer"]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 11))] for _ in range(60)]
    texts = []
    for _ in range(80):
        made = []
        for _ in range(rng.randint(0, 5)):
            w = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                at = rng.randint(0, len(w))
                w[at : at + rng.randint(0, 1)] = rng.choices(["z", *vocabulary], k=rng.randint(0, 1))
            made.append(rng.choice([" ", "  ", "\t"]).join(w))
        texts.append("\n".join(made))
    texts += [None, "", "\n\n", "end"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, line string, id string").repartition(5)
    got = {r["row"]["doc_id"]: r for r in lines.dedup_lines(docs).collect()}
    want = slow_dedup(texts)
    assert [got[i]["text"] for i in range(len(texts))] == want
    assert all(got[i]["n_lines"] == (0 if t is None else t.count("\n") + 1) for i, t in enumerate(texts))


def test_distance_of_one_edit():
    rng = random.Random(12)
    for _ in range(3000):
        a, b = ([rng.choice("ab") for _ in range(rng.randint(0, 5))] for _ in range(2))
        assert lines.one_edit_apart(a, b) == (slow_distance(a, b) <= 1)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert lines.dedup_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "one line"), (1, "one line"), (2, "one line\nother"), (None, "null ids come first"), (3, "null ids come first")]
    got = lines.dedup_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["text"], r["n_kept"]) for r in got) == [("", 0), ("null ids come first", 1), ("one line", 1), ("one line", 1), ("other", 1)]

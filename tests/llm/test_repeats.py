import random

import pytest

from tabstudy.llm import repeats


def slow_runs(words, min_words, min_periods):
    """All runs, by comparing the words with themselves at every distance."""
    n, found = len(words), set()
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if j > i and size >= max(min_words, min_periods * q):
                run = words[i : i + size]
                if not any(run[r:] == run[:-r] for r in range(1, q)):
                    found.add((i, size, q))
            i = j + 1
    return sorted(found)


def made_up_words(rng):
    n, kinds = rng.randint(0, 70), rng.randint(1, 4)
    words = [f"é{rng.randrange(kinds)}" for _ in range(n)]
    if n and rng.random() < 0.6:
        a = rng.randrange(n)
        p = 1 + rng.randrange(max(1, (n - a) // 3))
        words = words[:a] + [words[a + (i - a) % p] for i in range(a, n)]
    return words


@pytest.mark.parametrize("min_words, min_periods", [(2, 2), (6, 4), (5, 3)])
def test_automaton_equals_comparison_at_every_distance(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(500):
        words = made_up_words(rng)
        ids = [sorted(set(words)).index(w) for w in words]
        assert repeats.runs(ids, min_words, min_periods) == slow_runs(words, min_words, min_periods)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(1)
    sets = [made_up_words(rng) for _ in range(150)]
    sets.append([f"w{i}" for i in range(3000)] + [f"w{i % 700}" for i in range(2900)])  # a long text with a long period
    texts = [rng.choice([" ", "\n", "\t "]).join(w) for w in sets] + [None, "", " \r\n", "one"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(4)
    got = {r["row"]["doc_id"]: r for r in repeats.find_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = slow_runs(words, 6, 4)
        gone = {w for start, size, q in want for w in range(start + q, start + size)}
        assert [tuple(r) for r in got[i]["runs"]] == want
        assert got[i]["n_words"] == len(words)
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.find_runs(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "a a a a a a"), (1, "a a a a a a"), (None, "a b")], schema)
    assert sorted(r["collapsed"] for r in repeats.find_runs(twice).collect()) == ["a", "a", "a b"]
    with pytest.raises(ValueError):
        repeats.find_runs(twice, min_periods=2)

import random
import re

from tabstudy.llm.decontaminate import find_passages, hit_words, matched_items


def slow_words(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_hits(text, items, window):
    words, hit, ids = slow_words(text), set(), set()
    for i, t in items:
        item = slow_words(t)
        n = min(window, len(item))
        for j in range(len(item) - n + 1 if n else 0):
            for p in range(len(words) - n + 1):
                if words[p : p + n] == item[j : j + n]:
                    hit |= set(range(p, p + n))
                    ids.add(str(i))
    return len(words), len(hit), sorted(ids)


def test_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["a", "b", "é", "D4", "x"]
    sentence = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, sentence(rng.randint(1, 12))) for i in range(25)] + [(90, None), (91, "..."), (92, "only here"), (92, "twice")]
    texts = [sentence(rng.randint(0, 60)) for _ in range(60)] + [None, "", "!", "b", "Only HERE", items[3][1] * 50]
    texts += [items[4][1] + "|" + items[5][1]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (16 << 20, 60):
        found = find_passages(docs, bench, window=4, block_bytes=block).select(
            "row.doc_id", "n_words", hit_words().alias("n_hit"), matched_items().alias("items"), "matches"
        )
        got = {r["doc_id"]: r for r in found.collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(texts):
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == slow_hits(t, items, 4), (i, t)
            for m in got[i]["matches"]:
                item = [slow_words(x) for k, x in items if str(k) == m["item_id"]]
                part = slow_words(t)[m["doc_word"] : m["doc_word"] + m["length"]]
                assert any(part == w[m["item_word"] : m["item_word"] + m["length"]] for w in item)


def test_many_equal_short_items(spark):
    bench = spark.range(10_000).selectExpr("id item_id", "if(id % 2 = 0, 'yes', ' Yes!') text")
    docs = spark.createDataFrame([(i, "yes " * 1000 + "no") for i in range(60)] + [(60, "no")], "doc_id long, text string").repartition(1)
    found = find_passages(docs, bench).select("row.doc_id", "n_words", hit_words().alias("n_hit"), matched_items().alias("items"))
    got = found.selectExpr("doc_id = 60 clean", "n_words", "n_hit", "size(items) n", "get(items, 0) least").distinct().collect()
    assert sorted(map(tuple, got), key=str) == [(False, 1001, 1000, 10_000, "0"), (True, 1, 0, 0, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_passages(docs.limit(0), bench).count() == 0
    assert find_passages(docs, bench.limit(0)).first()["matches"] == []
    assert find_passages(docs, bench).first()["matches"][0]["length"] == 2

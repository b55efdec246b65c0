import numpy as np
from pyspark.sql import functions as F

from tabstudy.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(ids, v, queries, k):
    v = np.float32(v).astype(float)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    out = {}
    for q in queries:
        s = unit @ unit[ids.index(q)]
        out[q] = sorted((-s[i], ids[i]) for i in range(len(ids)) if ids[i] != q)[:k]
    return out


def test_recall_against_brute_force(spark):
    v = np.random.default_rng(1).standard_normal((4000, 48))
    v[100:200] = v[:100] + 0.1 * v[200:300]
    ids = list(range(4000))
    df = spark.createDataFrame([(i, x.tolist(), 0) for i, x in zip(ids, v)], SCHEMA)
    want = brute(ids, v, range(0, 4000, 40), 5)
    for block in (4096, 30):
        got = neighbours.nearest(df, F.col("vec_id") % 40 == 0, block=block).collect()
        assert len(got) == 500
        hits = sum(r["id"] in {i for _, i in want[r["query_id"]]} for r in got)
        assert hits / 500 >= 0.9
        for r in got:
            a, b = np.float32(v[r["query_id"]]).astype(float), np.float32(v[r["id"]]).astype(float)
            assert abs(r["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 1 << 16, (3000, 4), dtype=np.uint16)
    tables = [np.unique(codes[:, i], return_inverse=True) for i in range(4)]
    for q in codes[:20]:
        far = np.bitwise_count(codes ^ q).sum(axis=1)
        for radius in (0, 3, 17, 22, 64):
            assert neighbours.probe(q, tables, len(codes), radius)[far <= radius].all()


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [0.0, -1.0], 0)]
    odd = [(4, None, 0), (5, [0.0, 0.0], 0), (6, [nan, 1.0], 0), (7, [None, 1.0], 0), (8, [inf, 1.0], 0), (9, [1.0], 0), (None, [1.0, 1.0], 0)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = neighbours.nearest(df, F.lit(True), k=5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in got] == [(0, 1), (0, 2), (0, 3), (1, 0), (1, 2), (1, 3), (2, 0), (2, 1), (2, 3), (3, 0), (3, 1), (3, 2)]
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(df, F.lit(False)).count() == 0


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(3)
    same, others = rng.standard_normal(64).tolist(), rng.standard_normal((300, 64))
    rows = [(i, same, 0) for i in range(1, 40)] + [(100 + i, x.tolist(), 0) for i, x in enumerate(others)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(int(i), list(map(float, v)), 0) for i, v, _ in rows], SCHEMA)
    for parts in (1, 7):
        got = neighbours.nearest(df.repartition(parts), F.col("vec_id").isin(1, 20), k=5).orderBy("query_id", "rank").collect()
        assert [r["id"] for r in got] == [2, 3, 4, 5, 6, 1, 2, 3, 4, 5]
        assert len({r["score"] for r in got}) == 1

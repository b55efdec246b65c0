"""Record histories, calls until a subscription, unusual groups and explained scores against plain Python."""

import datetime
import itertools
import math
import random

from pyspark.sql import functions as F

from tabstudy.operators import records
from tabstudy.operators.attribution import explain_rows
from tabstudy.operators.features import CategoryEncoder
from tabstudy.operators.groups import unusual_groups
from tabstudy.operators.history import as_of, efforts_until
from tabstudy.operators.models import fit
from tabstudy.plans import records as record_jobs
from tabstudy.plans.context import study


def test_history_at_any_instant_equals_replaying_the_deliveries(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    history = record_jobs.contact_history(spark, tables, scratch).cache()
    contacts, fixes = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("bank_contacts", "contact_fixes"))
    for instant in ("2023-07-01 00:00:00", "2024-06-15 12:00:00", "2026-01-01 00:00:00"):
        rows, made = contacts.where(F.col("loaded_at") <= instant), fixes.where(F.col("fixed_at") <= instant)
        newest = rows.groupBy("record_id").agg(F.max(F.struct("loaded_at", F.struct(*rows.columns).alias("r"))).alias("v")).select("v.r.*")
        want, got = records.apply_fixes(newest, made), as_of(history, instant)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
    spans = {}
    for r in history.select("record_id", "valid_from", "valid_to").orderBy("record_id", "valid_from").collect():
        assert r["record_id"] not in spans or spans[r["record_id"]] <= r["valid_from"]
        spans[r["record_id"]] = r["valid_to"] or datetime.datetime.max
    assert history.count() > len(spans)


def test_calls_equal_a_plain_estimate(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(60) if i > 3 else None, rng.randrange(50), i, rng.randint(1, 4), rng.random() < 0.2) for i in range(300)]
    got = efforts_until(spark.createDataFrame(rows, "c int, at int, id int, n int, yes boolean"), "c", ["at", "id"], F.col("n"), F.col("yes")).orderBy("calls").collect()
    totals = []
    for c in range(60):
        total, done = 0, False
        for _, _, _, n, yes in sorted((r for r in rows if r[0] == c), key=lambda r: r[1:3]):
            total, done = total + n, yes
            if yes:
                break
        totals += [(total, done)] if total else []
    share, want = 1.0, []
    for calls in sorted({t for t, _ in totals}):
        at_risk, yes = sum(t >= calls for t, _ in totals), sum(d for t, d in totals if t == calls)
        share *= 1 - yes / at_risk
        want.append((calls, at_risk, yes, share))
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert all(abs(r["not_yet_share"] - w[3]) < 1e-12 for r, w in zip(got, want))


def slow_groups(rows, k, least):
    """Statistic of every group by full enumeration."""
    held = {}
    for size in range(k + 1):
        for cols in itertools.combinations(range(k), size):
            for r in rows:
                if all(r[c] is not None for c in cols):
                    n, y = held.get(tuple((c, r[c]) for c in cols), (0, 0))
                    held[tuple((c, r[c]) for c in cols)] = n + 1, y + r[k]
    held = {g: v for g, v in held.items() if v[0] >= least * len(rows)}
    out = {}
    for g, (n, y) in held.items():
        if g:
            stats = []
            for skip in g:
                pn, py = held[tuple(x for x in g if x != skip)]
                spread = n * (pn - n) * py * (pn - py)
                stats.append(pn * (y * pn - n * py) ** 2 / spread if spread else 0.0)
            out[g] = (n, y, min(stats))
    return {g: v for g, v in out.items() if len(out) * math.erfc(math.sqrt(v[2] / 2)) <= 0.05}


def test_groups_equal_full_enumeration(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        a, b, c = rng.choice("xyz"), rng.choice(["p", "q", None]), rng.choice("mn")
        rate = 0.6 if a == "x" and c == "m" else 0.4 if b == "q" else 0.2
        rows.append((a, b, c, int(rng.random() < rate)))
    df = spark.createDataFrame(rows, "a string, b string, c string, label int")
    want = slow_groups(rows, 3, 0.01)
    got = {tuple((i, r[i]) for i in range(3) if r[i] is not None): tuple(r)[3:] for r in unusual_groups(df, ["a", "b", "c"], F.col("label") == 1).collect()}
    assert len(want) >= 3 and got.keys() == want.keys()
    for g, (n, y, chi) in want.items():
        assert got[g][:2] == (n, y) and abs(got[g][3] - chi) < 1e-6 * chi
    by_chance = df.withColumn("label", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2)))
    assert unusual_groups(by_chance, ["a", "b", "c"], F.col("label") == 1).count() <= 1
    assert unusual_groups(df.limit(0), ["a", "b", "c"], F.col("label") == 1).count() == 0


def test_effects_are_the_mean_rise_over_all_orders(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        kind, far, age, n = rng.choice(["a", "b", "c"]), rng.choice(["u", "v"]), rng.randrange(60), rng.randrange(5)
        rows.append((i, kind, far, age, n, float(rng.random() < (0.8 if kind == "a" and age > 30 else 0.3 if n > 2 else 0.1))))
    df = spark.createDataFrame(rows, "id long, kind string, far string, age int, n int, label double")
    encoder = CategoryEncoder.fit(df, ["kind", "far"], ["age", "n"])
    model = fit(df, encoder, "tree", maxDepth=5)
    names = ["kind", "far", "age", "n"]
    column = [names.index(c) for _, c, _ in encoder.slots()]
    root = model.model._call_java("rootNode")

    def value(node, x, known):
        stats = list(node.impurityStats().stats())
        if node.subtreeDepth() == 0:
            return stats[1] / sum(stats)
        left, right, split = node.leftChild(), node.rightChild(), node.split()
        if column[split.featureIndex()] in known:
            return value(left if x[split.featureIndex()] <= split.threshold() else right, x, known)
        share = sum(left.impurityStats().stats()) / sum(stats)
        return share * value(left, x, known) + (1 - share) * value(right, x, known)

    probes = df.limit(6).unionByName(spark.createDataFrame([(-1, "a", None, None, 1, 0.0), (-2, "new", None, 3, 1, 0.0)], df.schema))
    features = {r["id"]: r["x"] for r in probes.select("id", encoder.feature_array().alias("x")).collect()}
    scores = {r["id"]: r["probability"] for r in model.score(probes).collect()}
    for r in explain_rows(model, probes, "id").collect():
        if r["id"] == -1:
            assert r["base_probability"] is not None and all(v is None for v in (r["probability"], *tuple(r)[3:]))
            continue
        v = {s: value(root, features[r["id"]], s) for k in range(5) for s in itertools.combinations(range(4), k)}
        orders = list(itertools.permutations(range(4)))
        for c in range(4):
            rise = [v[tuple(sorted(o[: o.index(c) + 1]))] - v[tuple(sorted(o[: o.index(c)]))] for o in orders]
            assert abs(r[3 + c] - sum(rise) / len(orders)) < 1e-9
        assert abs(r["probability"] - scores[r["id"]]) < 1e-9 and abs(r["base_probability"] - v[()]) < 1e-9


def test_saved_encoders_encode_other_tables(spark, data_dir):
    s = study(spark, f"{data_dir}/sf0.001")
    encoder = s.encoder()
    loaded = CategoryEncoder.load(spark, s.encoder_path)
    leads = spark.read.parquet(f"{data_dir}/sf0.001/fresh_leads.parquet")
    both = leads.select(encoder.feature_array().alias("a"), loaded.feature_array().alias("b"))
    assert loaded == encoder and both.where("a <=> b").count() == leads.count()

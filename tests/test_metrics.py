import random

import pytest

from tabstudy.operators import metrics


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label double")


def _brute_auc(rows):
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_a_tie(spark):
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0)]
    r = metrics.auc(_scored(spark, rows)).first()
    assert (r["positives"], r["negatives"]) == (3, 3)
    assert abs(r["auc"] - 7.5 / 9) < 1e-12


def test_auc_null_when_a_class_is_missing(spark):
    assert metrics.auc(_scored(spark, [(0.1, 1.0), (0.2, 1.0)])).first()["auc"] is None


@pytest.mark.parametrize("seed,ranges", [(5, None), (6, 7), (7, 40)])
def test_auc_and_roc_equal_brute_force(spark, seed, ranges):
    rnd = random.Random(seed)
    rows = [(float(rnd.randint(0, 300)), float(rnd.random() < 0.3)) for _ in range(1500)]
    df = _scored(spark, rows).repartition(6)
    want = _brute_auc(rows)
    assert abs(metrics.auc(df, ranges=ranges).first()["auc"] - want) < 1e-12
    pts = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_points(df, ranges=ranges).collect())
    area, prev = 0.0, (0.0, 0.0)
    for x, y in pts:
        area += (x - prev[0]) * (y + prev[1]) / 2
        prev = (x, y)
    assert abs(area - want) < 1e-9
    assert pts[-1] == (1.0, 1.0)


def test_binned_curve_is_exact_at_its_thresholds(spark):
    rnd = random.Random(9)
    rows = [(rnd.random(), float(rnd.random() < 0.2)) for _ in range(5000)]
    df = _scored(spark, rows)
    exact = {r["threshold"]: (r["tpr"], r["fpr"]) for r in metrics.roc_points(df).collect()}
    binned = metrics.roc_points_binned(df, bins=100).collect()
    assert len(binned) <= 100
    assert min(r["threshold"] for r in binned) == min(exact)
    for r in binned:
        assert exact[r["threshold"]] == (r["tpr"], r["fpr"])
    assert abs(metrics.auc_binned(df, bins=1000).first()["auc"] - _brute_auc(rows)) < 0.005


def test_accuracy_and_confusion(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (0, 0.0), (0, 0.0)], "prediction int, label double")
    r = metrics.accuracy(df).first()
    assert (r["rows"], r["correct"], r["accuracy"]) == (4, 3, 0.75)
    got = {(r["label"], r["prediction"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert got == {(1, 1): 1, (1, 0): 1, (0, 0): 2}


def test_auc_of_billions_of_rows_given_as_counts(spark):
    n = 8_000_000_000
    counts = spark.createDataFrame([(0.1, 0, n), (0.5, n, n), (0.9, n, 0)], "score double, pos long, neg long")
    got = metrics._auc_from_below(metrics.running_below(counts)).first()
    assert (got["positives"], got["negatives"]) == (2 * n, 2 * n)
    assert abs(got["auc"] - 0.875) < 1e-12

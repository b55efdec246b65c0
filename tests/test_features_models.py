import math

import pytest
from pyspark.sql import functions as F

from tabstudy.operators import explain, metrics, models, tuning
from tabstudy.operators.features import CategoryEncoder
from tabstudy.operators.models import encode, estimator, fit, fit_encoded


def _cats(spark, values):
    return spark.createDataFrame([(v, 1, 1.0) for v in values], "c string, n int, label double")


def test_index_ties_alphabetical_null_last(spark):
    enc = CategoryEncoder.fit(_cats(spark, ["z", "a", "m", " M ", None]), ["c"], ["n"])
    assert [c for c, _ in enc.levels[0]] == ["m", "a", "z", None]


def test_one_hot_drops_last_and_unseen_is_zero(spark):
    enc = CategoryEncoder.fit(_cats(spark, ["z", "a", "m", "m"]), ["c"], ["n"])
    rows = _cats(spark, ["m", "a", "z", "q"]).select("c", enc.feature_array().alias("f")).collect()
    got = {r["c"]: r["f"][:2] for r in rows}
    assert got == {"m": [1.0, 0.0], "a": [0.0, 1.0], "z": [0.0, 0.0], "q": [0.0, 0.0]}
    assert [(s, c, cat) for s, c, cat in enc.slots()] == [(0, "c", "m"), (1, "c", "a"), (2, "n", None)]


def _training(spark):
    rows = []
    for i in range(400):
        c = ["a", "b", "c"][i % 3]
        n = (i * 37) % 100
        label = 1.0 if (n + (30 if c == "a" else 0) + (i * 13) % 41) > 80 else 0.0
        rows.append((c, n, label))
    return spark.createDataFrame(rows, "c string, n int, label double")


def test_logistic_probability_is_sigmoid_of_coefficients(spark):
    train = _training(spark)
    enc = CategoryEncoder.fit(train, ["c"], ["n"])
    model = fit(train, enc, "logistic")
    w = model.model.coefficients.toArray()
    b = model.model.intercept
    for r in model.score(train).select("c", "n", "probability", enc.feature_array().alias("f")).take(20):
        margin = b + sum(wi * xi for wi, xi in zip(w, r["f"]))
        assert abs(r["probability"] - 1 / (1 + math.exp(-margin))) < 1e-9
    mllib = model.model.transform(enc.with_vector(train)).select("probability").take(5)
    mine = model.score(train).select("probability").take(5)
    assert all(abs(a["probability"][1] - b2["probability"]) < 1e-9 for a, b2 in zip(mllib, mine))


def test_missing_numeric_scores_null(spark):
    train = _training(spark)
    enc = CategoryEncoder.fit(train, ["c"], ["n"])
    for kind in ("logistic", "tree"):
        model = fit(train, enc, kind)
        rows = spark.createDataFrame([("a", None, 1.0), ("b", 5, 0.0)], "c string, n int, label double")
        got = {r["n"]: (r["probability"], r["prediction"]) for r in model.score(rows).collect()}
        assert got[None] == (None, None) and got[5][0] is not None


def test_leaf_rate_is_tree_probability_and_importances_sum_to_one(spark):
    train = _training(spark)
    enc = CategoryEncoder.fit(train, ["c"], ["n"])
    model = fit(train, enc, "tree", maxDepth=3)
    leaves = explain.leaf_profile(model, train).collect()
    assert sum(r["rows"] for r in leaves) == train.count()
    probs = {round(p, 9) for p in (r["probability"] for r in model.score(train).collect())}
    assert {round(r["positive_rate"], 9) for r in leaves} == probs
    for r in leaves:
        assert (r["prediction"] == 1) == (r["positive_rate"] > 0.5) or r["positive_rate"] == 0.5
    imp = explain.slot_importances(spark, model, "tree").agg(F.sum("importance")).first()[0]
    assert abs(imp - 1.0) < 1e-9


def test_model_round_trip(spark, scratch):
    from tabstudy.operators.models import FittedModel

    train = _training(spark)
    enc = CategoryEncoder.fit(train, ["c"], ["n"])
    model = fit(train, enc, "logistic")
    model.save(spark, f"{scratch}/m")
    back = FittedModel.load(spark, f"{scratch}/m")
    a = [r["probability"] for r in model.score(train).collect()]
    b = [r["probability"] for r in back.score(train).collect()]
    assert a == b
    n, auc, acc = metrics.evaluate(back.score(train))
    assert n == 400 and 0 <= auc <= 1


@pytest.mark.parametrize(
    ("kind", "grid", "fits"),
    [
        ("tree", [{"maxDepth": d} for d in (1, 2, 3, 5)], 1),
        ("boosted", [{"maxDepth": d, "maxIter": i} for d in (1, 2) for i in (2, 4)], 2),
    ],
)
def test_one_fit_serves_all_smaller_models_exactly(spark, monkeypatch, kind, grid, fits):
    train = _training(spark).withColumn("fold", F.col("n") % 2).repartition(2, "n").persist()
    fitted = []
    monkeypatch.setattr(tuning, "fit_encoded", lambda *a, **p: fitted.append(p) or fit_encoded(*a, **p))
    together = tuning.cross_validate(train, kind, ["c"], ["n"], grid, folds=2)
    assert len(fitted) == 2 * fits
    alone = [tuning.cross_validate(train, kind, ["c"], ["n"], [params], folds=2).fold_aucs[0] for params in grid]
    assert together.fold_aucs == alone
    assert len({tuple(a) for a in alone}) > 1


def test_trees_fit_each_combination_once_and_split_as_mllib_does(spark, monkeypatch):
    train = _training(spark).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30)))).persist()
    enc = CategoryEncoder.fit(train, ["c"], ["n"])
    fitted = []
    monkeypatch.setattr(models, "fit_encoded", lambda rows, *a, **p: fitted.append(rows.count()) or fit_encoded(rows, *a, **p))
    model = fit(train, enc, "tree", maxBins=8)
    assert fitted[0] <= 3 * 8 * 2 < train.count()
    plain = models.FittedModel("tree", enc, estimator("tree", maxBins=8).fit(encode(train, enc)))
    scores = [{(r["c"], r["n"]): r["probability"] for r in m.score(train).collect()} for m in (model, plain)]
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 3
    inputs = model.score(model.encoder.distinct_inputs(train))
    assert metrics.evaluate(inputs, rows="rows") == metrics.evaluate(plain.score(train))

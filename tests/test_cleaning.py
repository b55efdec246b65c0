import random

import pytest

from tabstudy.operators import outliers, quantiles


def _df(spark, values, kind="int"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_discrete_quartiles_of_one_to_four(spark):
    q = quantiles.exact_quantiles(_df(spark, [1, 2, 3, 4]), ["x"], [0.25, 0.75])
    assert q["x"] == [1.0, 3.0]


def test_no_values_gives_null(spark):
    q = quantiles.exact_quantiles(_df(spark, [None, None]), ["x"], [0.25, 0.75])
    assert q["x"] == [None, None]


def test_nan_is_not_a_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (2.0,), (None,)], "x double")
    assert quantiles.exact_quantiles(df, ["x"], [0.25, 0.75])["x"] == [1.0, 2.0]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([rnd.randint(-50, 50), 7, 7, 7]) for _ in range(3000)] + [None] * 20
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = quantiles.exact_quantiles(_df(spark, values).repartition(5), ["x"], probs)["x"]
    known = sorted(v for v in values if v is not None)
    want = [float(known[quantiles.rank_of(p, len(known)) - 1]) for p in probs]
    assert got == want


def test_inclusive_fences_flag_nulls(spark):
    df = _df(spark, [-3, 1, 2, 3, 4, 5, 6, 12, 13, None])
    fences = outliers.fit_fences(df, ["x"])
    f = fences.fences[0]
    assert (f.q1, f.q3, f.lower, f.upper) == (2.0, 6.0, -4.0, 12.0)
    flagged = outliers.flag_outliers(df, fences).where("outliers > 0").collect()
    assert sorted((r["x"] is None, r["x"]) for r in flagged) == [(False, 13), (True, None)]
    assert outliers.drop_outliers(df, fences).count() == 8


def test_zero_iqr_flags_only_other_values(spark):
    df = _df(spark, [5, 5, 5, 5, 9])
    fences = outliers.fit_fences(df, ["x"])
    assert [r["x"] for r in outliers.flag_outliers(df, fences).where("outliers = 1").collect()] == [9]


def test_row_loss_rounds_half_even(spark):
    df = _df(spark, list(range(31)) + [1000])
    fences = outliers.Fences((outliers.Fence("x", 0.0, 30.0, 0.0),))
    r = outliers.row_loss(df, fences).first()
    assert (r["before"], r["after"], r["loss"]) == (32, 31, 0.0312)


def test_row_loss_empty_is_null(spark):
    r = outliers.row_loss(_df(spark, []), outliers.Fences((outliers.Fence("x", 0.0, 1.0),))).first()
    assert r["before"] == 0 and r["loss"] is None


def test_clean_predicate_reaches_the_scan(spark, data_dir):
    from tabstudy.plans.context import study

    s = study(spark, f"{data_dir}/sf0.001")
    plan = outliers.drop_outliers(s.base(), s.fences())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(balance" in plan

"""Property checks: exact quantiles, labels and the oversampling comparison."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabstudy.functions.labels import binary_label
from tabstudy.operators import quantiles
from tabstudy.plans import modeling


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-20, 20)), min_size=1, max_size=60))
def test_exact_quantiles_match_sorted_ranks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    probs = [0.25, 0.5, 0.75]
    got = quantiles.exact_quantiles(df, ["x"], probs)["x"]
    known = sorted(v for v in values if v is not None)
    want = [float(known[quantiles.rank_of(p, len(known)) - 1]) if known else None for p in probs]
    assert got == want


def test_label_is_by_name_not_by_frequency(spark):
    # Made-up targets: yes is the larger class here, and spelled several ways.
    rows = [(" YES ",), ("yes ",), ("Yes",), ("no",), ("maybe",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "y string").select(binary_label("y", "yes", "no")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0, None, None]


def test_oversampling_arms_share_the_test_rows(spark, data_dir):
    rows = modeling.oversampling_effect_comparison(spark, f"{data_dir}/sf0.001").collect()
    assert {r["arm"] for r in rows} == {"oversampled", "plain"}
    assert len({r["test_rows"] for r in rows}) == 1 and len({r["baseline_accuracy"] for r in rows}) == 1
    assert all(0 <= r["test_auc"] <= 1 for r in rows)

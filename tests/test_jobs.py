"""Jobs over a folder of tables, each against another way to the same result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstudy.operators.features import CategoryEncoder
from tabstudy.plans import exports, modeling, streams
from tabstudy.plans.context import study
from tabstudy.sources.exports import read_quarantine


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_quarantine_report_counts_what_ingest_rejects(spark, tables, scratch):
    exports.ingest_contact_exports(spark, tables, scratch)
    rejected = read_quarantine(spark, f"{scratch}/lines").collect()
    report = exports.export_quarantine_report(spark, tables).collect()
    assert {r["reason"]: r["lines"] for r in report} == {k: sum(r["reason"] == k for r in rejected) for k in {r["reason"] for r in rejected}}


def test_test_rows_and_streamed_contacts_get_the_same_scores(spark, tables, scratch):
    scored = modeling.score_test_rows(spark, tables)
    assert scored.count() == study(spark, tables).test().count()
    assert scored.where("prediction <> cast(probability > 0.5 as double)").count() == 0
    streamed = streams.stream_score_contacts(spark, tables, scratch)
    assert streamed.count() == spark.read.parquet(f"{tables}/bank_contacts.parquet").count()
    # A record may have several versions, of which the test rows hold some.
    of_record = streamed.groupBy("record_id").agg(F.collect_set(F.round("probability", 9)).alias("known"))
    unknown = scored.join(of_record, "record_id", "left").where(~F.coalesce(F.array_contains("known", F.round("probability", 9)), F.lit(False)))
    assert unknown.count() == 0


def test_regression_minimises_its_penalised_loss(spark, tables):
    s = study(spark, tables)
    rows = s.oversampled_train().select("label", s.encoder().feature_array().alias("x")).toPandas()
    x, y = np.stack(rows["x"].to_numpy()).astype(float), rows["label"].to_numpy()
    scale = x.std(axis=0, ddof=1)
    used = scale > 0
    z = np.column_stack([np.ones(len(x)), (x[:, used] - x[:, used].mean(axis=0)) / scale[used]])
    penalty, w = np.diag([0.0, *np.ones(used.sum())]), np.zeros(z.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(z) + penalty, z.T @ (p - y) / len(z) + penalty @ w)
    want = np.zeros(x.shape[1])
    want[used] = w[1:] / scale[used]
    found = {r["slot"]: r["coefficient"] for r in modeling.fit_logistic_regression(spark, tables).collect()}
    got = np.array([found[i] for i in range(len(want))])
    assert np.abs((got - want) * scale).max() <= 1e-3 * np.abs(want * scale).max()
    assert found[-1] == pytest.approx(w[0] - want @ x.mean(axis=0), rel=1e-3, abs=1e-3)


def test_free_text_is_no_category(spark):
    rows = spark.createDataFrame([(f"note {i}", "a") for i in range(20)], "note string, job string")
    with pytest.raises(ValueError, match="note"):
        CategoryEncoder.fit(rows, ["job", "note"], [], max_categories=10)

"""Laws of the study's modelling jobs on the small tables."""

import pytest
from pyspark.sql import functions as F

from tabstudy.operators import metrics
from tabstudy.operators.features import CategoryEncoder
from tabstudy.operators.tuning import cross_validate, pick_best
from tabstudy.plans import modeling, sampling, streams
from tabstudy.plans.context import study, study_of
from tabstudy.plans.exports import ingest_contact_exports
from tabstudy.plans.records import apply_contact_fixes
from tabstudy.sources.csv import read_csv
from tabstudy.spec import StudySpec


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_models_beat_chance_on_test(spark, tables):
    for job in (modeling.logistic_campaign_study, modeling.tree_campaign_study, modeling.boosted_campaign_study):
        rows = {r["split"]: r for r in job(spark, tables).collect()}
        assert set(rows) == {"train", "test"}
        assert 0.6 <= rows["test"]["auc"] <= 1 and 0 <= rows["test"]["accuracy"] <= 1


def test_tree_shape_laws(spark, tables):
    r = modeling.fit_decision_tree(spark, tables).first()
    assert r["depth"] <= 5 and r["leaves"] <= 32 and r["nodes"] == 2 * r["leaves"] - 1
    assert r["train_rows"] == sampling.oversample_minority(spark, tables).count()
    rounds = modeling.fit_boosted_trees(spark, tables).collect()
    assert [r["round"] for r in rounds] == list(range(1, 21))
    assert rounds[0]["weight"] == 1.0 and all(r["weight"] == 0.1 for r in rounds[1:])


def test_every_slot_is_named_once(spark, tables):
    slots = modeling.feature_slots(spark, tables).collect()
    assert [r["slot"] for r in slots] == list(range(len(slots)))
    coef = modeling.fit_logistic_regression(spark, tables)
    assert coef.count() == len(slots) + 1
    assert coef.where("slot = -1 and column_name = 'intercept'").count() == 1


def test_test_rows_never_in_training(spark, tables):
    split = sampling.train_test_split(spark, tables)
    sides = split.groupBy("record_id").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    over = sampling.oversample_minority(spark, tables).select("record_id").distinct()
    test_ids = split.where("split = 'test'").select("record_id")
    assert over.join(test_ids, "record_id").count() == 0


def test_search_keeps_copies_in_one_fold_and_picks_the_best(spark, tables):
    from tabstudy.plans.context import study

    s = study(spark, tables)
    result = cross_validate(
        s.train(), "tree", list(s.spec.categorical), list(s.spec.numeric), grid=[{"maxDepth": 1}, {"maxDepth": 3}], folds=3
    )
    assert len(result.fold_aucs) == 2 and all(len(a) == 3 for a in result.fold_aucs)
    assert result.best_index == pick_best(result.mean_aucs)
    assert pick_best([0.7, 0.7, 0.6]) == 0
    folds = s.train().groupBy("record_id").agg(F.countDistinct("fold").alias("n"))
    assert folds.where("n > 1").count() == 0


def test_unseen_categories_fill_no_slot(spark, tables):
    enc = CategoryEncoder.fit(
        spark.createDataFrame([("a", 1), ("b", 2)], "c string, n int"), ["c"], ["n"]
    )
    rows = spark.createDataFrame([("zzz", 3)], "c string, n int").select(enc.feature_array().alias("f")).first()
    assert rows["f"] == [0.0, 3.0]


def test_clean_step_records_fences_and_loss(spark, tables):
    from tabstudy.plans import cleaning
    from tabstudy.plans.context import study

    s = study(spark, tables)
    s.clean()
    fences = spark.read.parquet(f"{s.clean_path}/fences").collect()
    assert sorted(r["column_name"] for r in fences) == ["balance", "campaign", "duration"]
    kept = spark.read.parquet(f"{s.clean_path}/row_loss").first()
    assert kept["loss"] == cleaning.outlier_row_loss(spark, tables).first()["loss"]


def test_study_of_a_csv_file_with_other_columns(spark, scratch):
    # Made-up loans: the amount decides whether one is repaid.
    lines = ["loan_id,branch,amount,repaid"] + [f"{i},{'north' if i % 3 else 'south'},{i % 10},{'good' if i % 10 < 4 else 'bad'}" for i in range(600)]
    with open(f"{scratch}/loans.csv", "w") as f:
        f.write("\n".join(lines))
    spec = StudySpec(("branch",), ("amount",), "repaid", "good", "bad", "loan_id", ("amount",))
    s = study_of(read_csv(spark, f"{scratch}/loans.csv"), spec)
    n, auc, _ = metrics.evaluate(s.model("tree").score(s.test()))
    assert n == s.test().count() > 100 and auc > 0.99
    # A null in an input of weight 0 is a missing input as well.
    row = s.model("logistic").score(spark.createDataFrame([("north", None)], "branch string, amount int")).first()
    assert row["probability"] is None and row["prediction"] is None


def test_changed_table_starts_a_new_study(spark, data_dir, scratch):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    rows.write.parquet(f"{scratch}/bank_contacts.parquet")
    before = study(spark, scratch).clean().count()
    rows.write.mode("append").parquet(f"{scratch}/bank_contacts.parquet")
    assert study(spark, scratch).clean().count() == 2 * before


def test_streams_read_tables_of_several_files_and_resume(spark, data_dir, scratch):
    for t in ("bank_contacts", "export_lines", "contact_fixes"):
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").repartition(3).write.parquet(f"{scratch}/{t}.parquet")
    total = spark.read.parquet(f"{scratch}/bank_contacts.parquet").count()
    for _ in range(2):
        counts = streams.stream_class_counts(spark, scratch, f"{scratch}/run_counts")
        assert sum(r["rows"] for r in counts.collect()) == total
        fixed = streams.stream_apply_fixes(spark, scratch, f"{scratch}/run_fixes")
        assert fixed.exceptAll(apply_contact_fixes(spark, scratch, f"{scratch}/batch").select(fixed.columns)).count() == 0
        lines = streams.stream_ingest_exports(spark, scratch, f"{scratch}/run_lines").count()
        assert lines == ingest_contact_exports(spark, scratch, f"{scratch}/run_batch_lines").count()


def test_large_tables_are_written_in_files_of_even_size(spark, tables, monkeypatch):
    from tabstudy.plans import context

    monkeypatch.setattr(context, "ROWS_PER_FILE", 100)
    s = context.Study(spark, tables, context.CONTACTS)
    for rows in (s.clean(), s.train(), s.oversampled_train()):
        sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) > 1 and max(sizes) <= 100

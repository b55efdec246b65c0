import datetime as dt

from tabstudy.operators import outliers, sampling
from tabstudy.session import run_dir, shared_dir
from tabstudy.sources import csv, views


def test_csv_round_trip_with_declared_schema(spark, scratch):
    # Made-up export rows for the test.
    text = (
        "record_id,customer_id,drive_id,contacted_at,age,job,marital,education,default,balance,housing,loan,"
        "contact,duration,campaign,pdays,previous,poutcome,y\n"
        '1,2,1001,2023-10-06 21:45:35,30,"technician, part time",married,tertiary,no,120,yes,no,cellular,300,2,-1,0,unknown,yes\n'
        "2,3,1002,2023-10-07 08:00:00,,admin,single,primary,no,-5,no,no,unknown,12,1,-1,0,unknown,no\n"
    )
    with open(f"{scratch}/export.csv", "w") as fh:
        fh.write(text)
    df = csv.read_csv(spark, f"{scratch}/export.csv", csv.CONTACT_EXPORT_SCHEMA)
    assert df.columns[8] == "in_default"
    rows = sorted(df.collect(), key=lambda r: r["record_id"])
    assert rows[0]["job"] == "technician, part time"
    assert rows[0]["contacted_at"] == dt.datetime(2023, 10, 6, 21, 45, 35)
    assert rows[1]["age"] is None and rows[1]["balance"] == -5


def test_keep_range_drops_nulls_and_pushes_down(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    kept = outliers.keep_range(df, "balance", low=0)
    assert kept.where("balance < 0 or balance is null").count() == 0
    assert kept.count() == df.where("balance >= 0").count()
    assert "GreaterThanOrEqual(balance,0)" in kept._jdf.queryExecution().executedPlan().toString()


def test_split_with_and_without_key(spark):
    df = spark.range(3000).withColumnRenamed("id", "k")
    train, test = sampling.split(df, key="k")
    assert train.count() + test.count() == 3000
    assert train.join(test, "k").count() == 0
    again, _ = sampling.split(df.repartition(5), key="k")
    assert sorted(r["k"] for r in again.collect()) == sorted(r["k"] for r in train.collect())
    a, b = sampling.split(df, seed=7)
    assert a.count() + b.count() == 3000


def test_cached_view_and_sql(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    with views.cached(df) as kept:
        views.register(kept, "tiny_rows")
        assert views.sql(spark, "SELECT count(*) AS n FROM tiny_rows WHERE n > :low", low=1).first()["n"] == 1
    assert not df.is_cached


def test_runs_write_below_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b

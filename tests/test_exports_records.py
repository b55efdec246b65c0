import datetime as dt
import random

from pyspark.sql import functions as F

from tabstudy.operators import records
from tabstudy.sources import exports

GOOD = "5,7,1001,2023-10-06 21:45:35,30,\"technician, part time\", married ,tertiary,no,120,yes,no,cellular,300,2,-1,0,unknown,yes"


def _lines(spark, texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no int, line string")


def test_parse_and_quarantine(spark):
    # Made-up export lines for the test, one per kind of damage.
    texts = [
        exports.HEADER + "\r",
        GOOD + "\r",
        "",
        GOOD.replace(",120,", ",1,200,"),
        GOOD.replace("5,7,", ",7,"),
        GOOD.replace(",30,", ",n/a,"),
        GOOD.replace("2023-10-06", "2023-02-30"),
        GOOD.replace("5,7,1001", "5,7,99999999999999999999"),
        GOOD[:40],
    ]
    parsed = exports.parse_lines(_lines(spark, texts))
    reasons = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert reasons == {2: None, 4: "field_count", 5: "missing_key", 6: "bad_number", 7: "bad_timestamp", 8: "bad_number", 9: "field_count"}
    row = exports.valid_rows(parsed).first()
    assert row["job"] == "technician, part time" and row["marital"] == "married"
    assert row["contacted_at"] == dt.datetime(2023, 10, 6, 21, 45, 35)
    report = {r["reason"]: (r["lines"], r["files"]) for r in exports.quarantine_report(exports.rejected_lines(parsed)).collect()}
    assert report == {"field_count": (2, 1), "missing_key": (1, 1), "bad_number": (2, 1), "bad_timestamp": (1, 1)}


def test_ingest_rerun_adds_nothing(spark, scratch):
    parsed = exports.parse_lines(_lines(spark, [GOOD, GOOD.replace("5,7,", "6,7,")]))
    for _ in range(2):
        exports.write_ingest(parsed, f"{scratch}/c")
    assert exports.read_ingested(spark, f"{scratch}/c").count() == 2


def test_corrected_file_replaces_its_rejects(spark, scratch):
    broken = _lines(spark, [GOOD, "cut short"]).withColumn("file_name", F.lit("0012"))
    exports.write_ingest(exports.parse_lines(broken), f"{scratch}/c")
    assert exports.read_quarantine(spark, f"{scratch}/c").count() == 1
    mended = _lines(spark, [GOOD, GOOD.replace("5,7,", "6,7,") + "\r"]).withColumn("file_name", F.lit("0012"))
    exports.write_ingest(exports.parse_lines(mended), f"{scratch}/c")
    assert exports.read_quarantine(spark, f"{scratch}/c").count() == 0
    assert {r["file_name"] for r in exports.read_ingested(spark, f"{scratch}/c").collect()} == {"0012"}


def test_one_carriage_return_is_stripped(spark):
    parsed = exports.parse_lines(_lines(spark, [GOOD + "\r", GOOD + "\r\r"]))
    assert sorted(r["y"] for r in exports.valid_rows(parsed).collect()) == ["yes", "yes\r"]


def _fixes(spark, rows):
    return spark.createDataFrame(
        rows,
        "fix_id long, record_id long, fixed_at timestamp, op string, balance int, duration int, campaign int, contact string, y string",
    )


def test_fixes_apply_in_correction_order_whatever_the_arrival(spark):
    t = dt.datetime(2024, 1, 1)
    current = spark.createDataFrame(
        [(1, 10, "no"), (2, 20, "no"), (3, 30, "no")], "record_id long, balance int, y string"
    ).withColumns({"duration": F.lit(1), "campaign": F.lit(1), "contact": F.lit("cellular")})
    rows = [
        (1, 1, t + dt.timedelta(hours=2), "upsert", 100, None, None, None, None),
        (2, 1, t + dt.timedelta(hours=1), "upsert", 50, None, None, None, "yes"),
        (3, 2, t + dt.timedelta(hours=1), "delete", None, None, None, None, None),
        (4, 2, t + dt.timedelta(hours=3), "upsert", 99, None, None, None, None),
        (5, 9, t, "upsert", 1, None, None, None, None),
        (6, 3, t, "upsert", 7, None, None, None, None),
        (7, 3, t, "upsert", 8, None, None, None, None),
    ]
    want = None
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        got = sorted((r["record_id"], r["balance"], r["y"]) for r in records.apply_fixes(current, _fixes(spark, shuffled)).collect())
        want = want or got
        assert got == want
    assert want == [(1, 100, "yes"), (3, 8, "no")]
    again = records.apply_fixes(records.apply_fixes(current, _fixes(spark, rows)), _fixes(spark, rows))
    assert sorted((r["record_id"], r["balance"], r["y"]) for r in again.collect()) == want
    assert [r["fix_id"] for r in records.unknown_fixes(current, _fixes(spark, rows)).collect()] == [5]


def test_current_record_is_latest_load(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, t, 5), (1, t + dt.timedelta(days=1), 6), (1, t, 5), (2, t, 9)], "record_id long, loaded_at timestamp, v int"
    )
    got = sorted((r["record_id"], r["v"]) for r in records.current_records(df, "record_id", "loaded_at").collect())
    assert got == [(1, 6), (2, 9)]


def test_fix_states_merge_in_any_split_and_order(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    contacts = spark.read.parquet(f"{tables}/bank_contacts.parquet")
    fixes = spark.read.parquet(f"{tables}/contact_fixes.parquet")
    current = records.current_records(contacts, "record_id", "loaded_at")
    want = records.apply_fixes(current, fixes)
    early, late = fixes.where("fix_id % 2 = 0"), fixes.where("fix_id % 2 = 1")
    states = records.fix_state(late).unionByName(records.fix_state(early)).unionByName(records.fix_state(late))
    got = records.apply_fix_state(current, records.merge_fix_states(states))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_keys_of_current_records_are_read_without_the_other_columns(spark):
    rows = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (2, 1, "only")], "record_id int, loaded_at int, note string")
    current = records.current_records(rows, "record_id", "loaded_at")
    assert sorted(map(tuple, current.collect())) == [(1, 2, "new"), (2, 1, "only")]
    keys = current.select("record_id")
    assert "max_by" not in keys._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r[0] for r in keys.collect()) == [1, 2]

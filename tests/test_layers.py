"""Tables that grow by layers, and the jobs on them, over streams of several files."""

import datetime
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tabstudy.operators import records
from tabstudy.operators.alarms import rate_alarms
from tabstudy.operators.history import follow_up
from tabstudy.plans import streams
from tabstudy.streaming.layers import Layers

SCHEMA = "id bigint, at bigint, v string"
DAY = datetime.timedelta(days=1)


def latest(rows):
    return records.current_records(rows, "id", "at")


def test_layers_hold_the_latest_versions_through_merges_and_replays(spark, scratch):
    rng = random.Random(1)
    table, want = Layers(spark, f"{scratch}/t", SCHEMA, latest, fan=2), {}
    states = []
    assert table.read().count() == 0
    for batch in range(8):
        rows = [(rng.randrange(12), 1000 * rng.randrange(100) + batch, str(batch)) for _ in range(6)]
        table.append(spark.createDataFrame(rows, SCHEMA), batch)
        for k, at, v in rows:
            want[k] = max(want.get(k, (-1, "")), (at, v))
        states.append(dict(want))
        assert {r["id"]: (r["at"], r["v"]) for r in table.read().collect()} == want
        if batch in (3, 7):
            # A stop while the layers were merged: the batch comes again.
            os.remove(f"{scratch}/t/{0:09d}-{batch:09d}/_SUCCESS")
            table.append(spark.createDataFrame(rows, SCHEMA), batch)
        assert {r["id"]: (r["at"], r["v"]) for r in table.read().collect()} == want
    assert len(table._cover(0, None)) == 1 and len(table._cover(0, 7)) == 3
    for batch in (1, 4, 7):
        assert {r["id"]: (r["at"], r["v"]) for r in table.read(before=batch).collect()} == states[batch - 1]


@pytest.fixture
def in_files(spark, data_dir, scratch):
    """A folder of tables whose contacts and leads are spread over several files, rows in a new order."""
    for name, parts in (("bank_contacts", 5), ("fresh_leads", 3)):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows.repartition(parts, F.xxhash64(*rows.columns)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_give_the_same_in_one_or_many_batches(spark, data_dir, in_files):
    for job in (streams.load_contacts_incremental, streams.stream_drive_progress, streams.stream_drive_alarms, streams.stream_lead_follow_up):
        whole, run = job(spark, f"{data_dir}/sf0.001"), f"{in_files}/{job.__name__}"
        columns = ["record_id", "loaded_at"] if "record_id" in whole.columns else whole.columns
        found = lambda table: sorted(map(str, table.select(columns).collect()))
        want = found(whole)
        assert found(job(spark, in_files, run, max_files=1)) == want
        # A stop before the last batch was noted as done.
        last = max(int(f) for f in os.listdir(f"{run}/checkpoint/commits") if f.isdigit())
        assert last >= 4
        for note in (f"{last}", f".{last}.crc"):
            os.remove(f"{run}/checkpoint/commits/{note}")
        assert found(job(spark, in_files, run, max_files=1)) == want


def test_alarms_equal_a_plain_loop(spark):
    rng, start = random.Random(2), datetime.date(2024, 1, 1)
    rows = []
    for drive in range(4):
        for day in range(60):
            n = rng.randint(1, 40)
            rate = 0.4 if day < 30 or drive == 0 else 0.1
            rows.append((drive, start + day * DAY, n, sum(rng.random() < rate for _ in range(n))))
    want, alarms = {}, 0
    for drive in range(4):
        total = yes = left = 0
        for _, day, n, y in sorted(r for r in rows if r[0] == drive):
            p, e = (yes + 1) / (total + 2), 0.0
            if total >= 100:
                e = max(0.0, left + (n - y) * math.log((1 - p / 2) / (1 - p)) - y * math.log(2))
            want[drive, day], alarms = (n, y, e, e >= 7), alarms + (e >= 7)
            left, total, yes = 0.0 if e >= 7 else e, total + n, yes + y
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "drive int, day date, n bigint, y bigint")
    got = {(r["drive"], r["day"]): tuple(r)[2:] for r in rate_alarms(df, "drive", "day", "n", "y").collect()}
    assert alarms > 2 and got.keys() == want.keys()
    for k, (n, y, e, alarm) in want.items():
        assert got[k][:2] == (n, y) and abs(got[k][2] - e) < 1e-9 and got[k][3] == alarm


def test_follow_up_equals_pairing_all(spark):
    rng, start = random.Random(3), datetime.datetime(2024, 1, 1)
    when = lambda: start + datetime.timedelta(hours=12 * rng.randrange(300))
    leads = [(i, rng.randrange(3), 1, when()) for i in range(80)] + [(900, None, 1, start), (901, 7, 1, start)]
    calls = [(rng.randrange(60), rng.randrange(3), rng.choice([1, 1, 2]), when(), rng.random() < 0.2) for _ in range(150)]
    calls += calls[:20] + [(61, None, 1, start, True)]
    got = follow_up(
        spark.createDataFrame(leads, "lead_id long, customer_id long, drive_id long, at timestamp"),
        spark.createDataFrame(calls, "record_id long, customer_id long, drive_id long, at timestamp, yes boolean"),
        ["customer_id", "drive_id"],
        30,
    )
    want = {}
    for lead, customer, drive, at in leads:
        hits = [c for c in calls if customer is not None and c[1:3] == (customer, drive) and at <= c[3] <= at + 30 * DAY]
        want[lead] = (len({c[0] for c in hits}), min((c[3] for c in hits), default=None), any(c[4] for c in hits))
    assert {r["lead_id"]: tuple(r)[1:] for r in got.collect()} == want

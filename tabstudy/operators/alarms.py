"""Alarms for groups whose share of yes falls well below its own past."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rate_alarms(days: DataFrame, group: str, day: str, total: str, yes: str, least: int = 100, limit: float = 7.0) -> DataFrame:
    """Append evidence and alarm to one row per group and day.

    Evidence is a running sum that never falls below 0: the log likelihood of a day's counts
    if the group's yes rate of all earlier days had halved, less that of an unchanged rate.
    It is 0 until the group has ``least`` rows behind it, raises an alarm from ``limit`` on,
    and starts again after an alarm.  A group is walked through in one piece, which has
    one entry for each of its days.
    """
    entry = F.struct(F.col(day).alias("day"), F.col(total).cast("long").alias("n"), F.col(yes).cast("long").alias("y"))
    zero = F.lit(0).cast("long")
    row_type = "array<struct<day:date,n:bigint,y:bigint,evidence:double,alarm:boolean>>"

    def step(s, d):
        p = (s["y"] + 1) / (s["n"] + 2)
        rise = (d["n"] - d["y"]) * F.log((1 - p / 2) / (1 - p)) - d["y"] * math.log(2)
        evidence = F.when(s["n"] < least, 0.0).otherwise(F.greatest(F.lit(0.0), s["left"] + rise))
        row = lambda e: F.struct(d["day"].alias("day"), d["n"].alias("n"), d["y"].alias("y"), e.alias("evidence"), (e >= limit).alias("alarm"))
        return F.transform(
            F.array(evidence),
            lambda e: F.struct(
                (s["n"] + d["n"]).alias("n"),
                (s["y"] + d["y"]).alias("y"),
                F.when(e >= limit, 0.0).otherwise(e).alias("left"),
                F.concat(s["rows"], F.array(row(e))).alias("rows"),
            ),
        )[0]

    start = F.struct(zero.alias("n"), zero.alias("y"), F.lit(0.0).alias("left"), F.array().cast(row_type).alias("rows"))
    walked = days.groupBy(group).agg(F.sort_array(F.collect_list(entry)).alias("line"))
    rows = walked.select(group, F.explode(F.aggregate("line", start, step, lambda s: s["rows"])).alias("r"))
    return rows.select(group, F.col("r.day").alias(day), F.col("r.n").alias(total), F.col("r.y").alias(yes), "r.evidence", "r.alarm")

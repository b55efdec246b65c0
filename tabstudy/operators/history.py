"""Time lines: what was known at each contact, what followed a lead, and every state of a record.

A contact is known from the moment when it has both happened and been loaded.
Running totals over a customer's time line give every contact what came before
it.  Time lines are cut into days: totals run within each day of a customer, and
over the customer's days, so a customer with very many contacts is spread over
as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.operators.records import FIX_VALUES, fix_state


def _running(rows: DataFrame, over: list[str], order: list[str]) -> DataFrame:
    """Append, over the rows up to each one, n, n_yes and the two greatest marks (time, record) of different records."""
    line = Window.partitionBy(*over).orderBy(*order)
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("best", F.max("mark").over(line.rowsBetween(Window.unboundedPreceding, -1)))
    # Of two marks that meet, the lesser one.  The greatest of these never has the best mark's record.
    beaten = F.when(F.col("best.record") != F.col("mark.record"), F.least("best", "mark"))
    return rows.withColumn("beaten", beaten).withColumns(
        {
            "n": F.sum("one").over(upto),
            "n_yes": F.sum("yes").over(upto),
            "first": F.max("mark").over(upto),
            "second": F.max("beaten").over(upto),
        }
    )


def known_before(rows: DataFrame, customer: str, record: str, at: str, loaded: str, positive: Column) -> DataFrame:
    """Per distinct (record, customer, at): prior_contacts, prior_yes and last_<at>.

    These cover the customer's other records that happened and were loaded
    strictly before ``at``; repeated deliveries count once.  Rows without a customer know
    nothing and are known to none.
    """
    known = F.greatest(at, loaded)
    versions = rows.groupBy(F.col(customer).alias("customer"), F.col(record).alias("record"), F.col(at).alias("time")).agg(
        F.min(known).alias("known"), F.min(F.when(positive, known)).alias("known_yes")
    )
    records = (
        versions.where("customer is not null and record is not null")
        .groupBy("customer", "record")
        .agg(F.min("known").alias("since"), F.min("known_yes").alias("yes_since"))
    )
    mark = F.struct("time", "record")
    none = F.when(F.lit(False), mark)
    zero, one = F.lit(0), F.lit(1)

    def event(when: str, asks: int, one: Column, yes: Column, mark: Column) -> Column:
        return F.struct(F.col(when).alias("at"), F.lit(asks).alias("turn"), one.alias("one"), yes.alias("yes"), mark.alias("mark"))

    # At the same instant, contacts ask (turn 0) before others become known (turn 1).
    asked = F.array(event("time", 0, zero, zero, none), event("known", 1, zero, zero, F.when(F.col("customer").isNotNull() & F.col("record").isNotNull(), mark)))
    counted = records.withColumn("time", F.col("since")).select(
        "customer", "record", "time", F.explode(F.array(event("since", 1, one, zero, none), event("yes_since", 1, zero, one, none))).alias("e")
    )
    line = versions.select("customer", "record", "time", F.explode(asked).alias("e")).unionByName(counted)
    line = line.select("customer", "record", "time", "e.*").where(F.col("at").isNotNull()).withColumn("day", F.to_date("at"))
    within = _running(line, ["customer", "day"], ["at", "turn"])
    days = within.groupBy("customer", "day").agg(
        F.sum("one").alias("one"), F.sum("yes").alias("yes"), F.max("first").alias("first"), F.max("second").alias("second")
    )
    part = lambda turn, one, yes, mark: F.struct(F.lit(turn).alias("turn"), one.alias("one"), yes.alias("yes"), mark.alias("mark"))
    none_yet, still = F.when(F.lit(False), F.col("first")), F.lit(0).cast("long")
    parts = F.array(part(0, still, still, none_yet), part(1, F.col("one"), F.col("yes"), F.col("first")), part(1, still, still, F.col("second")))
    before = _running(days.select("customer", "day", F.explode(parts).alias("p")).select("customer", "day", "p.*"), ["customer"], ["day", "turn"])
    before = before.where("turn = 0").select("customer", "day", *(F.col(c).alias(f"{c}_before") for c in ("n", "n_yes", "first", "second")))

    joined = within.where("turn = 0").join(before, ["customer", "day"], "left").join(records, ["customer", "record"], "left")
    own = lambda since: F.coalesce((F.col(since) < F.col("time")).cast("long"), F.lit(0))
    total = lambda c, since: (F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) - own(since)).cast("long")
    others = [F.when(~F.col(f"{m}.record").eqNullSafe(F.col("record")), F.col(f"{m}.time")) for m in ("first", "second", "first_before", "second_before")]
    return joined.select(
        F.col("record").alias(record),
        F.col("customer").alias(customer),
        F.col("time").alias(at),
        total("n", "since").alias("prior_contacts"),
        total("n_yes", "yes_since").alias("prior_yes"),
        F.greatest(*others).alias(f"last_{at}"),
    )


def follow_up(leads: DataFrame, contacts: DataFrame, pair: list[str], days: int) -> DataFrame:
    """(lead_id, contacts, first_contacted_at, subscribed) for every lead.

    ``leads`` have lead_id, the ``pair`` columns and ``at``; ``contacts`` have record_id, the
    pair, ``at`` and ``yes``.  A contact follows a lead of the same pair when it happens at the
    lead's time or up to ``days`` later; a record counts once, however many rows it has.

    Leads and contacts are never paired.  A contact is open to leads for the ``days`` before
    it, so running totals over a time line of openings, leads and contacts give each lead
    its count, and the next contact from there is its first.  Time lines are cut into pieces
    of ``days``, so that a busy pair is spread over several tasks.
    """
    width = days * 86_400_000_000
    time = F.unix_micros("at")
    piece = ((time - F.pmod(time, F.lit(width))) / width).cast("long")
    line = [*pair, "piece"]
    placed = (
        contacts.dropna(subset=pair)
        .select("record_id", *pair, time.alias("t"), "yes", F.explode(F.array(piece - 1, piece)).alias("piece"))
        .where("t is not null")
    )
    # Where the rows of one record are open at the same time, the later one opens after the earlier one.
    previous = F.lag("t").over(Window.partitionBy(*line, "record_id").orderBy("t"))
    opening = F.greatest(F.col("t") - width, previous + 1)
    event = lambda t, turn, one, called, yes: F.struct(t.alias("t"), F.lit(turn).alias("turn"), F.lit(one).alias("one"), called.alias("called"), yes.alias("yes"))
    none = F.lit(None).cast("long")
    both = F.array(event(F.col("opens"), 0, 1, none, none), event(F.col("t"), 2, -1, F.col("t"), F.when(F.col("yes"), F.col("t"))))
    calls = placed.withColumn("opens", opening).select(*line, F.explode(both).alias("e"))
    asked = leads.select("lead_id", *pair, piece.alias("piece"), event(time, 1, 0, none, none).alias("e"))
    events = asked.unionByName(calls, allowMissingColumns=True).select("lead_id", *line, "e.*")
    upto = Window.partitionBy(*line).orderBy("t", "turn")
    onwards = Window.partitionBy(*line).orderBy(F.desc("t"), F.desc("turn"))
    rows = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("contacts", F.sum("one").over(rows(upto))).withColumns({c: F.min(c).over(rows(onwards)) for c in ("called", "yes")})
    in_time = lambda c: F.col(c) <= F.col("t") + width
    return seen.where("turn = 1").select(
        "lead_id",
        F.col("contacts").cast("long").alias("contacts"),
        F.when(in_time("called"), F.timestamp_micros("called")).alias("first_contacted_at"),
        F.coalesce(in_time("yes"), F.lit(False)).alias("subscribed"),
    )


def record_spans(loads: DataFrame, fixes: DataFrame, key: str = "record_id", loaded: str = "loaded_at", values: tuple[str, ...] = FIX_VALUES) -> DataFrame:
    """Every state each record has had: its columns, valid_from and valid_to (null while it is current).

    A record's state changes when a row of it is loaded or a fix of it is made.  At any
    instant it is the latest loaded row, with the latest value that fixes gave each column;
    a deleted record never returns.  Of different rows loaded at one instant the greatest
    counts, comparing columns from left to right.  States that differ in nothing are one span.
    """
    cols = loads.columns
    rows = loads.groupBy(key, F.col(loaded).alias("at")).agg(F.max(F.struct(*cols)).alias("row"))
    made = fix_state(fixes.withColumn("at", F.col("fixed_at")), [key, "at"], values)
    given = {c: f"__new_{c}" for c in values}
    events = rows.unionByName(made.select(key, "at", "__deleted", *given.values()), allowMissingColumns=True)
    events = events.groupBy(key, "at").agg(*(F.max(c).alias(c) for c in ("row", "__deleted", *given.values())))
    line = Window.partitionBy(key).orderBy("at")
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    latest = events.select(
        key, "at", F.coalesce(F.max("__deleted").over(upto), F.lit(False)).alias("deleted"), *(F.last(c, True).over(upto).alias(c) for c in ("row", *given.values()))
    )
    state = F.struct(*((F.coalesce(given[c], f"row.{c}") if c in given else F.col(f"row.{c}")).alias(c) for c in cols))
    states = latest.select(key, "at", F.when(F.col("row").isNotNull() & ~F.col("deleted"), state).alias("state"))
    changed = states.withColumn("before", F.lag("state").over(line)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = changed.withColumn("valid_to", F.lead("at").over(line)).where("state is not null")
    return spans.select("state.*", F.col("at").alias("valid_from"), "valid_to")


def as_of(spans: DataFrame, instant: str) -> DataFrame:
    """The records as they were at an instant, from their spans."""
    at = F.lit(instant).cast("timestamp")
    return spans.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def efforts_until(rows: DataFrame, customer: str, order: list[str], effort: Column, positive: Column) -> DataFrame:
    """(calls, at_risk, subscribed, not_yet_share): how much effort it takes until a customer's first positive row.

    A customer's efforts add up in ``order``, through the first positive row.  Those without
    one count as followed up to their total, not as refusals: not_yet_share is the
    Kaplan-Meier estimate.  Rows without a customer take no part.
    """
    placed = rows.where(F.col(customer).isNotNull()).select(customer, F.struct(*order).alias("place"), effort.alias("effort"), positive.alias("yes"))
    first = placed.groupBy(customer).agg(F.min(F.when(F.col("yes"), F.col("place"))).alias("first"))
    counted = placed.join(first, customer).where("first is null or place <= first")
    totals = counted.groupBy(customer).agg(F.sum("effort").cast("bigint").alias("calls"), F.max(F.col("first").isNotNull()).alias("yes"))
    steps = totals.groupBy("calls").agg(F.count("*").alias("n"), F.count_if("yes").alias("subscribed"))
    # One row for each distinct total.
    at_risk = F.sum("n").over(Window.orderBy(F.desc("calls")).rowsBetween(Window.unboundedPreceding, 0))
    share = F.product(1 - F.col("subscribed") / F.col("at_risk")).over(Window.orderBy("calls").rowsBetween(Window.unboundedPreceding, 0))
    return steps.withColumn("at_risk", at_risk).select("calls", "at_risk", "subscribed", share.alias("not_yet_share"))

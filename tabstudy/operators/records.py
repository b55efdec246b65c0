"""Current records and the correction feed.

A record can be delivered several times; the current version is the row with
the greatest load time.  Corrections (upserts and deletes) apply per record in
correction order.  Both are aggregations by key, combined on the map side, so
a record with millions of versions or fixes costs one partial result per
task; the join afterwards sees one row per key on each side.

Applying fixes is order-independent by construction: per record and value
column the last non-null upsert value wins (``max_by`` over the correction
order), and any delete removes the record, because fixes after a delete are
ignored and fixes before it no longer matter.  Fixes reduce to a small state
per record (deleted or not; per column the latest value and its order), and
states merge associatively, so fixes may arrive in any order and in any
number of batches, and re-applying the same fixes changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIX_VALUES = ("balance", "duration", "campaign", "contact", "y")


def current_records(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per key the row with the greatest order value; all columns unchanged.

    Exact repeats collapse; among different rows sharing the greatest order
    value one is kept.
    """
    cols = df.columns
    latest = df.groupBy(key).agg(F.max_by(F.struct(*(c for c in cols if c != key)), F.col(order)).alias("__row"))
    return latest.select(*[F.col(key) if c == key else F.col("__row")[c].alias(c) for c in cols])


def _fix_order() -> Column:
    return F.struct(F.col("fixed_at"), F.col("fix_id"))


def fix_state(fixes: DataFrame, key: str | list[str] = "record_id", values: tuple[str, ...] = FIX_VALUES) -> DataFrame:
    """Per record: whether any fix deletes it, and per value column the last non-null
    upsert value with its correction order (fixed_at, fix_id)."""
    upsert = F.col("op") == "upsert"
    aggs = [F.max(F.col("op") == "delete").alias("__deleted")]
    for c in values:
        order = F.when(upsert & F.col(c).isNotNull(), _fix_order())
        aggs += [F.max_by(F.col(c), order).alias(f"__new_{c}"), F.max(order).alias(f"__ord_{c}")]
    return fixes.groupBy(key).agg(*aggs)


def merge_fix_states(states: DataFrame, key: str = "record_id", values: tuple[str, ...] = FIX_VALUES) -> DataFrame:
    """Combine fix states of the same records (from earlier and later fixes) into one.

    Associative, commutative and idempotent: merging a state with itself, or
    merging in any order, gives the same state.
    """
    aggs = [F.max("__deleted").alias("__deleted")]
    for c in values:
        aggs += [F.max_by(f"__new_{c}", f"__ord_{c}").alias(f"__new_{c}"), F.max(f"__ord_{c}").alias(f"__ord_{c}")]
    return states.groupBy(key).agg(*aggs)


def apply_fix_state(
    current: DataFrame,
    state: DataFrame,
    key: str = "record_id",
    values: tuple[str, ...] = FIX_VALUES,
    keep_deleted: bool = False,
) -> DataFrame:
    """Current records with a fix state applied: given values set, deleted records removed.

    With keep_deleted, deleted records stay as tombstones flagged in a boolean
    ``deleted`` column.
    """
    merged = current.join(state.select(key, "__deleted", *[f"__new_{c}" for c in values]), key, "left")
    deleted = F.coalesce(F.col("__deleted"), F.lit(False))
    out = []
    for c in current.columns:
        out.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) if c in values else F.col(c))
    if keep_deleted:
        return merged.select(*out, deleted.alias("deleted"))
    return merged.where(~deleted).select(*out)


def apply_fixes(
    current: DataFrame,
    fixes: DataFrame,
    key: str = "record_id",
    values: tuple[str, ...] = FIX_VALUES,
    keep_deleted: bool = False,
) -> DataFrame:
    """Current records after the fixes: upserts set given values, deletes remove.

    Fixes naming unknown records change nothing.
    """
    return apply_fix_state(current, fix_state(fixes, key, values), key, values, keep_deleted)


def unknown_fixes(current: DataFrame, fixes: DataFrame, key: str = "record_id") -> DataFrame:
    """Fixes whose record is not among the current records."""
    return fixes.join(current.select(key), key, "left_anti")

"""Structured Streaming jobs over arriving contact rows, export lines and fixes.

Every job reads its source folder as a file stream, records its progress in a
checkpoint folder and writes to tables that a restart neither loses nor
doubles:

* running counts use Spark's stateful aggregation (complete mode); each
  micro-batch rewrites the small result table;
* row outputs use the exactly-once Parquet file sink, or write one folder per
  micro-batch id, which a replayed batch overwrites instead of appending to;
* keyed tables (current records, fixes, counts, follow-ups) grow by layers: a
  micro-batch appends its own rows, and readers merge them.

The generic functions take a source folder and a file-name pattern, so the
same job runs on a folder that keeps receiving files.  With ``max_files`` each
micro-batch reads at most that many new files; ``run_to_end`` processes what
is there and stops, and the next start resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabstudy.functions.dates import utc_day
from tabstudy.functions.labels import binary_label
from tabstudy.functions.text import normalize_text
from tabstudy.operators import records
from tabstudy.operators.alarms import rate_alarms
from tabstudy.operators.history import follow_up
from tabstudy.operators.models import FittedModel
from tabstudy.operators.outliers import Fences, flag_outliers
from tabstudy.session import exists, sub_folders
from tabstudy.sources import exports
from tabstudy.streaming.layers import Layers


def file_stream(
    spark: SparkSession, folder: str, pattern: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Parquet files of folder whose names match pattern, read as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process every available file in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _per_batch(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


# -- running counts -------------------------------------------------------------


def class_counts(rows: DataFrame, target: str, out: str) -> None:
    """Running rows per normalised target: yes, no, or other (null included)."""
    norm = normalize_text(target)
    label = F.when(norm == "yes", "yes").when(norm == "no", "no").otherwise("other")
    counts = rows.groupBy(label.alias("label_text")).agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")


def null_audit(rows: DataFrame, out: str) -> None:
    """Running null count per column and rows read, rewritten after every batch."""
    cols = rows.columns
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])

    def write(batch: DataFrame, batch_id: int) -> None:
        per_col = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("null_count")) for i, c in enumerate(cols)]
        )
        batch.select(F.explode(per_col).alias("s"), "rows").select("s.column_name", "s.null_count", "rows").write.mode(
            "overwrite"
        ).parquet(f"{out}/audit")

    run_to_end(agg.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")


def outlier_flags(rows: DataFrame, fences: Fences, key: str, nonnegative: str, out: str) -> None:
    """Flag rows against fixed fences; write flagged rows and per-batch counts."""
    cols = fences.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        base = batch.where(F.col(nonnegative) >= 0)
        flagged = flag_outliers(base.select(key, "loaded_at", *cols), fences).persist()
        try:
            flagged.where(F.col("outliers") > 0).write.mode("overwrite").parquet(_per_batch(f"{out}/outliers", batch_id))
            per_col = F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"f_{c}").alias("flagged_rows"))
                    for c in cols
                ]
            )
            counts = flagged.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"{c}_out").alias(f"f_{c}") for c in cols])
            counts.select(F.explode(per_col).alias("s"), "rows").select(
                "s.column_name", "rows", F.coalesce("s.flagged_rows", F.lit(0)).cast("bigint").alias("flagged_rows")
            ).write.mode("overwrite").parquet(_per_batch(f"{out}/counts", batch_id))
        finally:
            flagged.unpersist()

    run_to_end(rows.writeStream.foreachBatch(write), f"{out}/checkpoint")


def outlier_totals(spark: SparkSession, out: str) -> DataFrame:
    return (
        spark.read.parquet(f"{out}/counts")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), F.sum("flagged_rows").alias("flagged_rows"))
    )


# -- row outputs ----------------------------------------------------------------


def score_rows(rows: DataFrame, model: FittedModel, cols: list[str], out: str) -> None:
    """Append each row's probability and prediction to a Parquet table (exactly once)."""
    scored = model.score(rows).select(*cols, "probability", "prediction")
    run_to_end(scored.writeStream.format("parquet").option("path", f"{out}/scores"), f"{out}/checkpoint")


def ingest_exports(lines: DataFrame, out: str) -> None:
    """Parse arriving export lines; valid rows and quarantined lines per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_lines(batch).persist()
        try:
            exports.valid_rows(parsed).write.mode("overwrite").parquet(_per_batch(f"{out}/contacts", batch_id))
            exports.rejected_lines(parsed).write.mode("overwrite").parquet(_per_batch(f"{out}/quarantine", batch_id))
        finally:
            parsed.unpersist()

    run_to_end(lines.writeStream.foreachBatch(write), f"{out}/checkpoint")


# -- keyed tables -----------------------------------------------------------------


def _current(spark: SparkSession, out: str, key: str, order: str, schema: StructType | str) -> Layers:
    return Layers(spark, f"{out}/current", schema, lambda rows: records.current_records(rows, key, order))


def load_current(rows: DataFrame, key: str, order: str, out: str) -> None:
    """Keep, per key, the greatest ``order`` version of all arriving rows.

    A late row, or one replayed after a restart, never replaces a newer version.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _current(batch.sparkSession, out, key, order, rows.schema).append(batch, batch_id)

    run_to_end(rows.writeStream.foreachBatch(write), f"{out}/checkpoint")


def read_current(spark: SparkSession, out: str, key: str, order: str, schema: StructType) -> DataFrame:
    return _current(spark, out, key, order, schema).read()


VERSIONS = "record_id bigint, version struct<loaded_at: timestamp, contacted_at: timestamp, drive_id: bigint, label: double>"
PROGRESS = "drive_id bigint, call_date date, contacts bigint, labelled bigint, yes_count bigint"
FOLLOW_UPS = "lead_id bigint, contacts bigint, first_contacted_at timestamp, subscribed boolean, batch_id bigint"
COUNTS = ("contacts", "labelled", "yes_count")


def _progress(spark: SparkSession, out: str) -> Layers:
    counts = [F.sum(c).alias(c) for c in COUNTS]
    return Layers(spark, f"{out}/progress", PROGRESS, lambda rows: rows.groupBy("drive_id", "call_date").agg(*counts))


def drive_progress(rows: DataFrame, out: str, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Contacts and subscriptions per drive and UTC day, each record counted once, in its current version.

    A micro-batch adds what it changes: its new versions count, and the versions
    that they replace are taken back.  ``then`` gets the counts after every batch.
    """
    label = F.coalesce(binary_label("y", "yes", "no"), F.lit(-1.0))
    version = F.struct("loaded_at", "contacted_at", "drive_id", label.alias("label"))
    narrow = rows.select("record_id", version.alias("version"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held, progress = _current(spark, out, "record_id", "version", VERSIONS), _progress(spark, out)
        held.append(batch, batch_id)
        new, old = held.batch(batch_id), held.read(before=batch_id).withColumnRenamed("version", "old")
        changed = new.join(old, "record_id", "left").where("old is null or version > old")
        signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
        counted = changed.select(F.explode(signed).alias("c")).where("c.v is not null").select("c.sign", "c.v.*")
        progress.append(
            counted.select(
                "drive_id",
                utc_day("contacted_at").alias("call_date"),
                F.col("sign").alias("contacts"),
                F.when(F.col("label") >= 0, F.col("sign")).otherwise(0).alias("labelled"),
                F.when(F.col("label") == 1, F.col("sign")).otherwise(0).alias("yes_count"),
            ),
            batch_id,
        )
        if then:
            then(read_progress(spark, out), batch_id)

    run_to_end(narrow.writeStream.foreachBatch(write), f"{out}/checkpoint")


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    """drive_id, call_date, contacts, those with a label, and subscriptions."""
    return _progress(spark, out).read().where("contacts > 0")


def drive_alarms(rows: DataFrame, out: str) -> None:
    """After every micro-batch, each drive's days anew with the evidence that its yes rate has halved."""

    def write(progress: DataFrame, batch_id: int) -> None:
        days = progress.where("labelled > 0").select("drive_id", "call_date", F.col("labelled").alias("contacts"), "yes_count")
        rate_alarms(days, "drive_id", "call_date", "contacts", "yes_count").write.mode("overwrite").parquet(f"{out}/alarms/{batch_id:09d}")

    drive_progress(rows, out, write)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/alarms/{max(sub_folders(spark, f'{out}/alarms'))}")


def lead_follow_up(leads: DataFrame, contacts: DataFrame, out: str, days: int = 30) -> None:
    """Whether each lead was called in its drive within ``days``, kept up to date over both streams.

    A micro-batch looks again at the leads of those customers and drives that it
    has leads or calls of, whichever came first.
    """
    pair = ["customer_id", "drive_id"]
    asked = leads.select("lead_id", *pair, F.col("created_at").alias("at"))
    called = contacts.select("record_id", *pair, F.col("contacted_at").alias("at"), F.coalesce(binary_label("y", "yes", "no") == 1, F.lit(False)).alias("yes"))
    both = asked.unionByName(called, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = Layers(spark, f"{out}/events", both.schema, lambda rows: rows.distinct())
        events.append(batch, batch_id)
        touched = events.batch(batch_id).select(*pair).distinct()
        known = events.read(before=batch_id + 1).join(touched, pair, "left_semi")
        found = follow_up(known.where("lead_id is not null"), known.where("lead_id is null"), pair, days)
        _follow_ups(spark, out).append(found.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    run_to_end(both.writeStream.foreachBatch(write), f"{out}/checkpoint")


def _follow_ups(spark: SparkSession, out: str) -> Layers:
    return Layers(spark, f"{out}/follow_up", FOLLOW_UPS, lambda rows: records.current_records(rows, "lead_id", "batch_id"))


def read_follow_ups(spark: SparkSession, out: str) -> DataFrame:
    """lead_id, contacts, first_contacted_at and subscribed of every lead."""
    return _follow_ups(spark, out).read().drop("batch_id")


def apply_fixes_stream(fixes: DataFrame, base: DataFrame, key: str, out: str) -> None:
    """Merge arriving fixes into the records, in correction order whatever the arrival order.

    The base records are written once.  A micro-batch appends what its fixes say of each
    record: deleted or not, and per column the latest value with its correction order.
    Such states merge in any order, so late fixes take their place in fixed_at order, a
    delete stays final, and a replayed batch changes nothing.  Readers apply the merged
    states to the base records.
    """
    spark = base.sparkSession
    base_path, rejects = f"{out}/base", f"{out}/rejected_fixes"
    # A stop during set-up leaves a table without its success marker, which is then written anew.
    if not exists(spark, f"{base_path}/_SUCCESS"):
        base.write.mode("overwrite").parquet(base_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        known = s.read.schema(base.schema).parquet(base_path).select(key)
        records.unknown_fixes(known, batch).write.mode("overwrite").parquet(_per_batch(rejects, batch_id))
        _fix_states(s, out, key, fixes.schema).append(records.fix_state(batch, key), batch_id)

    run_to_end(fixes.writeStream.foreachBatch(write), f"{out}/checkpoint")


def _fix_states(spark: SparkSession, out: str, key: str, fixes: StructType) -> Layers:
    schema = records.fix_state(spark.createDataFrame([], fixes), key).schema
    return Layers(spark, f"{out}/fix_state", schema, lambda states: records.merge_fix_states(states, key))


def read_fixed(spark: SparkSession, out: str, key: str, fixes: StructType) -> DataFrame:
    """The records after every fix merged so far, without the deleted ones."""
    return records.apply_fix_state(spark.read.parquet(f"{out}/base"), _fix_states(spark, out, key, fixes).read(), key)

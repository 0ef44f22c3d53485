"""Streaming time tracking: per-user, per-category hours kept current as exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.plans.timesheets import parse_entries
from dealerlake.session import job_dir
from dealerlake.sources.tables import TIME_ENTRIES
from dealerlake.streaming.batches import read_batches, run_to_end, write_batch

HOUR_DELTAS = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("seconds", T.LongType()),
    T.StructField("entries", T.LongType()),
])


def export_stream(spark: SparkSession, source_dir: str, glob: str = "*.csv",
                  file_format: str = "csv") -> DataFrame:
    """Time-tracking export files as a stream (``;``-separated text, or Parquet)."""
    reader = spark.readStream.schema(TIME_ENTRIES).option("pathGlobFilter", glob)
    if file_format == "csv":
        return reader.option("header", True).option("sep", ";").csv(source_dir)
    return reader.parquet(source_dir)


def start_hours(exports: DataFrame, root: str, checkpoint: str, available_now=True):
    """Parse each batch of export rows, quarantine failures, add its hours to the totals.

    Each batch writes its quarantined rows and its per-(user, category) sums into its own
    folders; the checkpoint guarantees every export file lands in exactly one batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        entries, quarantine = parse_entries(batch)
        write_batch(quarantine, f"{root}/quarantine", batch_id)
        sums = (entries.where(F.col("user").isNotNull() & F.col("category").isNotNull())
                .groupBy("user", "category")
                .agg(F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("seconds"),
                     F.count("duration_seconds").alias("entries")))
        write_batch(sums, f"{root}/hours", batch_id)

    writer = exports.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hours(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: hours (unrounded) and entries per user and category."""
    sums = read_batches(spark, f"{root}/hours", HOUR_DELTAS)
    return sums.groupBy("user", "category").agg(
        (F.sum("seconds") / F.lit(3600.0)).alias("hours"),
        F.sum("entries").cast("long").alias("entries"))


def hours_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "timesheet-hours")
    exports = export_stream(spark, folder, "time_entries.parquet", "parquet")
    run_to_end(start_hours(exports, f"{root}/table", f"{root}/checkpoint"))
    return read_hours(spark, f"{root}/table")

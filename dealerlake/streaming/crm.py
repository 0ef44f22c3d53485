"""Streaming CRM jobs: the current-state event table and per-group event counts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dealerlake.plans.crm import read_current_state, upsert_current_events
from dealerlake.session import ensure_importable, job_dir
from dealerlake.sources.tables import CRM_EVENTS, read_table
from dealerlake.streaming.batches import read_batches, run_to_end, write_batch


def event_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CRM_EVENTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# ---------------------------------------------------------------- current state

def start_current_events(events: DataFrame, table: str, checkpoint: str, available_now=True):
    """Upsert every micro-batch of the activity extract into the current-state table.

    A batch that is applied again after a restart changes nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_current_events(table, batch)

    writer = events.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- counts

GROUP_DELTAS = T.StructType([
    T.StructField("employees_collection", T.StringType()),
    T.StructField("event_type_id", T.StringType()),
    T.StructField("delta", T.LongType()),
])
COUNT_STATE = T.StructType([
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("counted", T.BooleanType()),
    T.StructField("employees_collection", T.StringType()),
    T.StructField("event_type_id", T.StringType()),
])


def _move_event(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per event: when a newer version arrives, take it out of its old group and into its new
    one. Versions no newer than the stored one change nothing."""
    # Keep only the newest row while reading, so many copies of one event cost no memory.
    newest = None
    for pdf in frames:
        if len(pdf):
            candidate = pdf.loc[pdf["modified_at"].idxmax()]
            if newest is None or candidate["modified_at"] > newest["modified_at"]:
                newest = candidate
    if newest is None:
        return
    if state.exists:
        old_at, old_counted, old_emp, old_type = state.get
        if newest["modified_at"] <= pd.Timestamp(old_at):
            return
    else:
        old_counted, old_emp, old_type = False, None, None
    counted = bool(newest["_known"]) and newest["event_type_id"] is not None
    emp = newest["employees_collection"].lower() if isinstance(newest["employees_collection"], str) else None
    typ = newest["event_type_id"].lower() if counted else None
    state.update((newest["modified_at"].to_pydatetime(), counted, emp, typ))
    rows = []
    if old_counted:
        rows.append((old_emp, old_type, -1))
    if counted:
        rows.append((emp, typ, 1))
    if rows:
        yield pd.DataFrame(rows, columns=["employees_collection", "event_type_id", "delta"])


def start_event_counts(events: DataFrame, clients: DataFrame, table: str, checkpoint: str,
                       available_now=True):
    """Keep per (employee list, event type) counts of current, known-client events.

    The stream is keyed by event id with per-event state holding the version counted so
    far; a newer version emits -1 for its old group and +1 for its new one. Each batch
    sums its deltas per group into its own folder.
    """
    known = clients.select("client_id").distinct().withColumn("_known", F.lit(True))
    keyed = (events.join(known, "client_id", "left")
             .withColumn("_known", F.coalesce("_known", F.lit(False)))
             .select("event_id", "modified_at", "employees_collection", "event_type_id",
                     "_known"))
    ensure_importable(events.sparkSession)
    deltas = keyed.groupBy("event_id").applyInPandasWithState(
        _move_event, GROUP_DELTAS, COUNT_STATE, "append", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("employees_collection", "event_type_id").agg(
            F.sum("delta").alias("delta"))
        write_batch(summed, table, batch_id)

    writer = deltas.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_event_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: the deltas of every batch summed per group; empty groups vanish."""
    deltas = read_batches(spark, table, GROUP_DELTAS)
    out = deltas.groupBy("employees_collection", "event_type_id").agg(
        F.sum("delta").cast("long").alias("event_count"))
    return out.where(F.col("event_count") > 0)


# ---------------------------------------------------------------- jobs over a folder

def current_events_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the activity extract of ``folder`` into a fresh current-state table."""
    root = job_dir(spark, "crm-current-events")
    run_to_end(start_current_events(event_stream(spark, folder, "crm_events.parquet"),
                                    f"{root}/table", f"{root}/checkpoint"))
    return read_current_state(spark, f"{root}/table")


def event_counts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the activity extract of ``folder`` into a fresh per-group count table."""
    root = job_dir(spark, "crm-event-counts")
    run_to_end(start_event_counts(event_stream(spark, folder, "crm_events.parquet"),
                                  read_table(spark, folder, "crm_clients"),
                                  f"{root}/table", f"{root}/checkpoint"))
    return read_event_counts(spark, f"{root}/table")

"""Streaming tender report: report rows produced as report mails arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.plans.tenders import REPORT_COLUMNS, notice_fields
from dealerlake.session import job_dir
from dealerlake.sources.mail import select_report_messages
from dealerlake.sources.tables import TENDER_MESSAGES, read_table
from dealerlake.streaming.batches import earlier_batches, read_batches, run_to_end, write_batch

SELECTION = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def _newest_per_date(selection: DataFrame) -> DataFrame:
    w = Window.partitionBy("report_date").orderBy(F.col("received_at").desc(), F.col("id"))
    return (selection.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
            .drop("_pos"))


def start_tender_report(messages: DataFrame, sheet_rows: DataFrame, root: str,
                        checkpoint: str, available_now=True):
    """Write report rows for each batch's newest report mail per date.

    A batch's mail is written only when it beats the mail already chosen for its date by
    earlier batches. Readers keep, per date, only the rows of the newest chosen mail, so
    a newer report for a date replaces that date's rows.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        chosen = select_report_messages(batch).select("report_date", "id", "received_at")
        before = earlier_batches(read_batches(spark, f"{root}/selection", SELECTION),
                                 batch_id).drop("batch_id")
        winners = _newest_per_date(before.withColumn("_old", F.lit(True)).unionByName(
            chosen.withColumn("_old", F.lit(False)))).where(~F.col("_old")).drop("_old")
        winners = winners.cache()
        write_batch(winners, f"{root}/selection", batch_id)
        rows = sheet_rows.join(winners.select("report_date", F.col("id").alias("message_id")),
                               "message_id", "inner")
        write_batch(notice_fields(rows).select(*REPORT_COLUMNS), f"{root}/rows", batch_id)
        winners.unpersist()

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_tender_report(spark: SparkSession, root: str, sheet_rows_schema: T.StructType) -> DataFrame:
    """Current report rows: per date, the rows of the newest report mail."""
    selection = _newest_per_date(read_batches(spark, f"{root}/selection", SELECTION))
    report_schema = T.StructType([
        T.StructField("report_date", T.DateType()), T.StructField("message_id", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()), T.StructField("subject", T.StringType()),
        T.StructField("organizer", T.StringType()), T.StructField("high_value", T.DoubleType()),
        T.StructField("tax_id", T.StringType()), T.StructField("postal_code", T.StringType()),
        T.StructField("winner_region", T.StringType()), T.StructField("winner_city", T.StringType()),
        T.StructField("winner_name", T.StringType()), T.StructField("result", T.StringType())])
    rows = read_batches(spark, f"{root}/rows", report_schema)
    keep = selection.select("report_date", F.col("id").alias("message_id"),
                            F.col("batch_id").alias("_chosen_in"))
    current = rows.join(keep, ["report_date", "message_id"], "inner").where(
        F.col("batch_id") == F.col("_chosen_in"))
    return current.select(*REPORT_COLUMNS)


def tender_report_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "tender-report")
    messages = (spark.readStream.schema(TENDER_MESSAGES)
                .option("pathGlobFilter", "tender_messages.parquet").parquet(folder))
    sheet_rows = read_table(spark, folder, "tender_rows")
    run_to_end(start_tender_report(messages, sheet_rows, f"{root}/table", f"{root}/checkpoint"))
    return read_tender_report(spark, f"{root}/table", sheet_rows.schema)

"""Streaming market ingest: workbooks loaded as new files are listed in the report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealerlake.plans.market import file_catalog, ingest_status, market_history
from dealerlake.session import job_dir
from dealerlake.sources.tables import MARKET_FILES, read_table
from dealerlake.streaming.batches import earlier_batches, read_batches, run_to_end, write_batch

HISTORY = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("region", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("section", T.StringType()),
    T.StructField("quantity_text", T.StringType()), T.StructField("brand_text", T.StringType()),
])


def start_market_ingest(files: DataFrame, cells: DataFrame, root: str, checkpoint: str,
                        available_now=True):
    """Load each batch of newly listed files.

    A file is loaded when it is the smallest path of its folder and month among the files
    seen so far; a file chosen earlier and later beaten by a smaller path stays on disk but
    drops out on read. Every listed file is recorded, so its status can always be given.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = batch.select("path", "modified_at", "length")
        write_batch(listed, f"{root}/files", batch_id)
        seen = earlier_batches(read_batches(spark, f"{root}/files", MARKET_FILES),
                               batch_id).drop("batch_id")
        catalog = file_catalog(seen.unionByName(listed))
        new_paths = listed.select("path")
        fresh = catalog.join(new_paths, "path", "left_semi")
        write_batch(market_history(fresh, cells), f"{root}/facts", batch_id)

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_market_history(spark: SparkSession, root: str) -> DataFrame:
    """Facts of the files that are chosen over everything listed so far."""
    files = read_batches(spark, f"{root}/files", MARKET_FILES).drop("batch_id")
    chosen = file_catalog(files).where("chosen").select("path")
    facts = read_batches(spark, f"{root}/facts", HISTORY).drop("batch_id")
    return facts.join(chosen, "path", "left_semi")


def read_ingest_status(spark: SparkSession, root: str, cells: DataFrame) -> DataFrame:
    files = read_batches(spark, f"{root}/files", MARKET_FILES).drop("batch_id")
    return ingest_status(files, cells)


def market_ingest_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "market-ingest")
    files = (spark.readStream.schema(MARKET_FILES)
             .option("pathGlobFilter", "market_files.parquet").parquet(folder))
    cells = read_table(spark, folder, "market_cells")
    run_to_end(start_market_ingest(files, cells, f"{root}/table", f"{root}/checkpoint"))
    return read_market_history(spark, f"{root}/table")

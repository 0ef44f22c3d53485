"""Tables written one micro-batch folder at a time, and read back as one dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealerlake.sources.tables import read_stored

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders of ``root`` as one table with a ``batch_id`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return read_stored(spark, root, full)


def earlier_batches(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replayed batch ignores its own)."""
    return df.where(F.col(BATCH_COLUMN) < batch_id)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

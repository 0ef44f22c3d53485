"""Tables made of several folders whose changes readers see all at once.

A writer puts new data into folders of their own and then publishes a list of the folders that count
now. The list is a single small file, so a stop at any moment leaves the last published state
readable. One writer at a time may publish to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.sources.tables import read_stored

RELEASES = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("folder", T.StringType()),
])


def new_folder() -> str:
    """A name, relative to the table, for a folder that nobody has used."""
    return f"data/{uuid.uuid4().hex}"


def _releases(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, f"{table}/releases", RELEASES)


def published(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each part of the table, as last published; empty if nothing was."""
    releases = _releases(spark, table)
    last = releases.where(F.col("number") == releases.agg(F.max("number")).scalar())
    return {row.part: row.folder for row in last.collect()}


def publish(spark: SparkSession, table: str, parts: Mapping[str, str]) -> None:
    """From now on, the table consists of these folders, given for each part's name."""
    number = (_releases(spark, table).agg(F.max("number")).first()[0] or 0) + 1
    rows = [(number, part, folder) for part, folder in parts.items()]
    # One task writes one file, which appears in one step.
    spark.createDataFrame(rows, RELEASES).coalesce(1).write.mode("append").parquet(
        f"{table}/releases")


def read_folders(spark: SparkSession, table: str, folders: Iterable[str],
                 schema: T.StructType) -> DataFrame:
    """The rows in some of the table's folders."""
    paths = sorted({f"{table}/{folder}" for folder in folders})
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)

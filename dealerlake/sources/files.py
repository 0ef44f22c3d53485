"""Listing input files as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, glob: str = "*",
               recursive: bool = True) -> DataFrame:
    """One row per file under ``folder`` matching ``glob``: ``path``, ``modified_at``, ``length``.

    File contents are never read: the binary-file source only lists when ``content`` is
    not selected. Names starting with ``_`` or ``.`` are skipped by Spark's file listing.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz")
                        .alias("modified_at"), "length")

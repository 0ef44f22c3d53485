"""Input tables of the dealer's analytics, with explicit schemas.

Each input is one Parquet dataset named after the table inside a folder
(``<folder>/<name>.parquet``). Reading with the declared schema keeps types stable
whatever the files infer, and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRM_CLIENTS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("rank", T.StringType()),
])

CRM_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("event_type_id", T.StringType()),
    T.StructField("employees_collection", T.StringType()),
    T.StructField("added_by_employee_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

TIME_ENTRIES = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("duration", T.StringType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("source_month", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
])

TERRITORIES = T.StructType([
    T.StructField("rep", T.StringType()),
    T.StructField("region", T.StringType()),
])

SECTION_FIXES = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("old_section", T.StringType()),
    T.StructField("new_section", T.StringType()),
])

MARKET_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
])

MARKET_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

MAIL_PART = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("mime_type", T.StringType()),
    T.StructField("data", T.StringType()),
])

TENDER_MESSAGES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("parts", T.ArrayType(MAIL_PART)),
])

TENDER_ROWS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("added_on", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("organizer", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("result", T.StringType()),
])

SCHEMAS = {
    "crm_clients": CRM_CLIENTS,
    "crm_events": CRM_EVENTS,
    "time_entries": TIME_ENTRIES,
    "registrations": REGISTRATIONS,
    "territories": TERRITORIES,
    "section_fixes": SECTION_FIXES,
    "market_files": MARKET_FILES,
    "market_cells": MARKET_CELLS,
    "tender_messages": TENDER_MESSAGES,
    "tender_rows": TENDER_ROWS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType = TIME_ENTRIES,
                   sep: str = ";") -> DataFrame:
    """UTF-8 delimited text with a header row, every column read as declared (no inference)."""
    return (spark.read.schema(schema)
            .option("header", True).option("sep", sep).option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE").csv(path))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session's catalog, such as ``crm.clients``."""
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of ``partition_column``.

    Filters and column choices on the result are pushed into the database queries.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=partitions,
                           properties=properties or {})


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> None:
    """Save a stage result for later stages; with ``partition_by``, rewriting replaces only
    the partitions present in ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, empty when there is none yet.

    Spark itself looks for the path, so it may be in any file system that the session knows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_written(df: DataFrame, path: str) -> DataFrame:
    """What was written of ``df`` to ``path``, with the columns and types it had."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

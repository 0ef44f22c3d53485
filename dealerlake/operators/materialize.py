"""Writing an intermediate table once so later stages read it instead of recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealerlake.session import job_dir


def materialize(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the shared folder and read it back.

    Used where a stage feeds several later passes (a global fill value and the main pass,
    or many reports over one clean table): the stage runs once, its lineage is cut, and a
    lost executor costs a re-read of the table rather than a recomputation.
    ``options`` are passed to the Parquet writer.
    """
    path = job_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)

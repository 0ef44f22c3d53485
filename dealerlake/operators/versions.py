"""Keeping the latest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str] | str, order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows equal in key and ``order`` must be copies of each other, so which copy survives
    does not matter. Planned as a top-1 window: Spark keeps a partial top-1 per key before
    the shuffle (``WindowGroupLimit``), so repeated versions are dropped map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1).drop("_version_rank"))

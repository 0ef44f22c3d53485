"""Ranking and top-per-group selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_counts(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Rank rows by a count column descending, ties sharing the lowest rank (1, 1, 3).

    The rank of a count is 1 + the number of rows with a greater count. It is computed on
    the histogram of distinct counts, which is small (counts that sum to N take at most
    about sqrt(2 * N) distinct values), and joined back, so the rows themselves are never
    gathered into a single task. The join is left to adaptive execution, which broadcasts
    the histogram once its real size is known.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    return df.join(ranks, value, "inner")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") == 1).drop("_pos"))

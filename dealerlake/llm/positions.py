"""Row numbers over very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.graph import cut_lineage


def number_rows(df: DataFrame, order: Sequence[Column], group: str | None = None,
                name: str = "pos") -> DataFrame:
    """``df`` with each row's place from 0 in ``order``, within each value of ``group`` if given.

    Rows are dealt to sorted ranges and counted there; a row's number is its place in the range plus
    the rows of earlier ranges. So no group has to fit into one task, and only the counts, one row for
    each range and group, are brought together. Rows that are equal in all of ``order`` get
    different numbers in any order; a random number keeps many of them from filling one range.
    ``group`` must not be null.
    """
    keys = [group] if group else []
    order = [*keys, *order, "_tie"]
    # Spark reads the rows once more to find the ranges, so they are not computed twice.
    ranged = (cut_lineage(df.withColumn("_tie", F.rand(7))).repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id()))
    placed = cut_lineage(ranged)
    counts = placed.groupBy("_range", *keys).agg(F.count("*").alias("_rows"))
    earlier = (Window.partitionBy(*keys).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order))
    return (placed.withColumn("_inside", inside)
            .join(counts.drop("_rows"), ["_range", *keys])
            .withColumn(name, F.col("_before") + F.col("_inside") - 1)
            .select(*df.columns, name))

"""Small relational steps whose NULL and ordering rules the reports rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source: output}`` in output order."""
    return df.select(*[F.col(src).alias(out) for src, out in mapping.items()])


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows with a missing value are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group, as in SQL."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Sum per group, as data-frame libraries do: groups with a NULL key are dropped and a
    group holding only NULL values sums to 0."""
    kept = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return kept.groupBy(*keys).agg(F.coalesce(F.sum(col), F.lit(0)).alias(name or col))


def distinct_values_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per non-NULL key: the distinct non-NULL values sorted by code point, and whether
    any row of the group has a NULL value. Partial aggregation deduplicates map-side."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sort_array(F.collect_set(col)).alias("values"),
                 F.max(F.col(col).isNull()).alias("has_null")))


def share_of_group(df: DataFrame, keys: Sequence[str], col: str) -> Column:
    """``col`` as a percentage of its group's total (NULL when the total is 0)."""
    total = F.sum(col).over(Window.partitionBy(*keys))
    return F.try_divide(F.col(col), F.nullif(total, F.lit(0))) * 100


def _forward(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _backward(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in cols]


def first_rows(df: DataFrame, cols: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by ``cols`` ascending with NULL last (each task keeps
    its own top ``n`` before one small merge; the table is never sorted as a whole)."""
    return df.orderBy(*_forward(cols)).limit(n)


def last_rows(df: DataFrame, cols: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows of the same order, returned in forward order."""
    return df.orderBy(*_backward(cols)).limit(n).orderBy(*_forward(cols))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

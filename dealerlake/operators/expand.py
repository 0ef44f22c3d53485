"""Expanding a count column into unit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Units generated per intermediate row; bounds every array built by the expansion.
CHUNK = 1024


def expand_units(df: DataFrame, col: str) -> DataFrame:
    """A row whose count q is above 1 becomes ceil(q) rows: floor(q) rows of 1 and, when q
    is fractional, one more holding q - floor(q). Other rows (q <= 1, negative or NULL)
    stay single. The sum of the column is preserved.

    A count is cut into chunks before its units are generated, so a huge one never builds a
    huge array.
    """
    q = F.col(col)
    n = F.when(q > 1, F.ceil(q)).otherwise(F.lit(1)).cast("long")
    whole = F.when(q > 1, F.floor(q)).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / CHUNK).cast("long"))
    first = F.col("_chunk") * CHUNK + 1
    last = F.least(F.col("_chunk") * CHUNK + CHUNK, F.col("_n"))
    out = (df.withColumn("_n", n).withColumn("_whole", whole)
           .withColumn("_chunk", F.explode(chunks))
           .withColumn("_unit", F.explode(F.sequence(first, last))).drop("_chunk"))
    value = (F.when(F.col("_whole").isNull(), q)
             .when(F.col("_unit") <= F.col("_whole"), F.lit(1.0))
             .otherwise(q - F.col("_whole")))
    return out.withColumn(col, value).drop("_n", "_whole", "_unit")

"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` saved by ``checkpoint()`` in the shared folder, so later steps don't recompute it.

    Spark deletes the files when nothing refers to them any more
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """``df`` over all tasks: for small tables whose rows each make thousands of others."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node``, ``component``: each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of an orderable type; order, repeats and self-links
    don't matter, nulls link nothing. Two steps alternate until each component is a star around
    its smallest node. The first ties each node's larger neighbours to its smallest one, the
    second does so with the smaller neighbours; the number of rounds grows with the logarithm of
    a component's size. A round is two aggregations and two joins over the links; hubs only ever
    appear as join keys, which Spark can split.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return (df.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def lowest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("low"))

    def unsettled(df: DataFrame) -> bool:
        ends = (df.select(F.col("a").alias("node"), F.lit(1).alias("up"))
                .union(df.select(F.col("b").alias("node"), F.lit(0).alias("up"))))
        return not (ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("hub"))
                    .where("ups > 1 or (ups = 1 and hub = 0)").isEmpty())

    links = cut_lineage(tidy(links))
    rounds = 0
    while unsettled(links):
        if (rounds := rounds + 1) > max_rounds:
            raise RuntimeError(f"links are not settled after {max_rounds} rounds")
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(lowest(both), "a")
                 .where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        large = cut_lineage(tidy(large))
        small = large.join(lowest(large), "a")
        links = cut_lineage(tidy(small.select("b", "low").toDF("a", "b")
                                 .union(small.select("a", "low").toDF("a", "b"))))
    stars = links.toDF("node", "component")
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())

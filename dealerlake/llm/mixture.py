"""Mixing sources to target weights by balanced sampling."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.graph import cut_lineage
from dealerlake.session import ensure_importable

NEARLY = 1e-9
# Documents of a source that are decided together in the end.
LANDING = 12


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``source``, ``source_size``, ``docs``, ``target``: how much each source gives to the mix.

    ``sizes`` has ``source`` and ``size`` of each document. In order of their names, null last,
    sources take the ``weights`` in turn. Targets add up to the size of all documents; one stops
    at ``max_repeats`` times what its source has, and the others share the rest by weight. The
    two windows run over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    rows = (totals.withColumn("turn", turn)
            .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]),
                                               (F.col("turn") - 1) % len(weights) + 1))
            .withColumn("most", F.col("source_size") * float(max_repeats)))
    # Sources reach their stop in this order as the common level rises.
    order = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    return (rows.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                              F.col("level"))).over(everything))
            .select("source", "source_size", "docs",
                    F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), "most")
                    .alias("target")))


def settle(chances: list[float], sizes: list[float], seed: int, land: bool) -> list[float]:
    """Turn chances into 0 or 1, keeping their sum and the sum of chance times size.

    Three undecided documents always leave a direction in which both sums stay the same; they
    move along it, either way with the odds that keep each one's chance, until one is decided.
    Two are left in the end. With ``land`` the last ``LANDING`` are decided together: of all ways to
    take or leave them, the one whose size comes nearest, then the one whose number does.
    """
    rng, chances = random.Random(seed), list(chances)
    waiting = [i for i, p in enumerate(chances) if 0 < p < 1][::-1]
    active: list[int] = []
    while True:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < 3 or land and len(active) + len(waiting) <= LANDING:
            break
        a, b, c = (sizes[i] for i in active)
        way = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        ahead = min((1 - chances[i]) / w if w > 0 else chances[i] / -w
                    for i, w in zip(active, way, strict=True) if w)
        back = min(chances[i] / w if w > 0 else (1 - chances[i]) / -w
                   for i, w in zip(active, way, strict=True) if w)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for i, w in zip(active, way, strict=True):
            moved = chances[i] + step * w
            chances[i] = 0.0 if moved < NEARLY else 1.0 if moved > 1 - NEARLY else moved
        active = [i for i in active if 0 < chances[i] < 1]
    if land and active:
        last = waiting + active
        odds, size = np.array([chances[i] for i in last]), np.array([sizes[i] for i in last], float)
        options = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        best = np.lexsort((np.abs(options.sum(axis=1) - odds.sum()),
                           np.abs(options @ size - odds @ size)))[0]
        for i, taken in zip(last, options[best].tolist(), strict=True):
            chances[i] = float(taken)
    return chances


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (5, 2, 1),
                max_repeats: float = 3, block: int = 5000) -> DataFrame:
    """How often the mix takes each document.

    Returns for every row ``id_col``, ``source_col``, ``size`` (words), ``source_size``,
    ``target`` (words that the source should give, see :func:`source_targets`), ``copies`` and
    ``taken`` (copies times size). A document is taken as often as the target goes into its
    source, whole times; for the rest, blocks of about ``block`` documents are sampled so that
    their number and their words both come out right. Two undecided documents remain in a
    block; they form blocks again until each source has only one, where the last few are decided
    together. Texts are only measured, never
    moved. The same rows give the same mix, however they are partitioned.

    Null and empty texts have size 0 and take part as documents. A null source is a source. Rows
    that are repeated are sampled one by one. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    sizes = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, max_repeats))
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = (sizes.join(targets, same).drop(targets["source"]).withColumn("repeats", repeats)
            .withColumn("whole", F.floor(F.col("repeats") + NEARLY))
            .withColumn("chance", F.greatest(F.col("repeats") - F.col("whole"), F.lit(0.0)))
            .drop("repeats"))

    def sample(land: bool):
        def run(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["shuffled", "id", "size"], kind="stable")
            seed = int(frame["block"].iloc[0]) + len(frame)
            frame["chance"] = settle(frame["chance"].tolist(), frame["size"].tolist(), seed, land)
            return frame
        return run

    left = int(targets.agg(F.max("docs")).first()[0] or 0)
    parts, level, count = [], 0, F.col("docs")
    while True:
        land = left <= block
        blocks = F.greatest(F.ceil(count / block), F.lit(1)) if not land else F.lit(1)
        rows = (rows.withColumn("shuffled", F.xxhash64("id", "size", F.lit(level)))
                .withColumn("block", F.pmod("shuffled", blocks)))
        done = cut_lineage(rows.groupBy("source", "block").applyInPandas(sample(land), rows.schema))
        if land:
            parts.append(done)
            break
        parts.append(done.where("chance in (0, 1)"))
        rows = done.where("chance not in (0, 1)")
        left, level, count = 2 * math.ceil(left / block), level + 1, 2 * F.ceil(count / block)
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return every.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size",
                        "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **rules: float) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with how many ``copies`` of each.

    Rows are sampled by :func:`mix_sources`, which also explains the ``rules``. Those that agree in id,
    source and size, such as repeated rows or rows without an id, share the copies that the mix takes of
    them as evenly as possible. A column called ``copies`` is replaced.
    """
    keys = [id_col, source_col, "_size"]
    taken = cut_lineage(
        mix_sources(docs, id_col, text_col, source_col, **rules)
        .groupBy(id_col, source_col, F.col("size").alias("_size"))
        .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0"))
    sized = docs.drop("copies").withColumn("_size", word_count(F.col(text_col)))

    def chosen(part: DataFrame) -> DataFrame:
        own = part.select(*[F.col(c).alias(f"_own{i}") for i, c in enumerate(keys)], "_copies", "_rows")
        same = [sized[c].eqNullSafe(own[f"_own{i}"]) for i, c in enumerate(keys)]
        return sized.join(own, same)

    columns = [c for c in docs.columns if c != "copies"]
    single = chosen(taken.where("_rows = 1")).select(*columns, F.col("_copies").alias("copies"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(text_col))
    share = F.floor(F.col("_copies") / F.col("_rows")) + (
        F.col("_place") <= F.col("_copies") % F.col("_rows")).cast("long")
    shared = (chosen(taken.where("_rows > 1")).withColumn("_place", place)
              .withColumn("copies", share).where("copies > 0").select(*columns, "copies"))
    return single.unionByName(shared)


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents with source weights 5, 2, 1 and at most three copies of each."""
    return (mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", "taken"))

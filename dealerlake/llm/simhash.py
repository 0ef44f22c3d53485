"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.llm.graph import connected_components, cut_lineage, spread
from dealerlake.session import ensure_importable

BITS = 64
# Shingles whose bits are counted at once, so that 16-bit counters suffice.
BLOCK = 1 << 15
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text, unsigned.

    Each bit is 1 where over half of the word shingles' XXH64 values have it set. A-Z are
    lower-cased and words are what ASCII white space separates. A text of fewer words is one
    shingle; a null text, like one without words, has fingerprint 0.
    """
    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    words = min(words, len(parts))
    first, last = starts[: len(parts) - words + 1], ends[words - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(first), BLOCK):
        spans = zip(first[at: at + BLOCK].tolist(), last[at: at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, words: int = 4, seed: int = 42) -> Column:
    """:func:`simhash` of a text column, as a signed long with the same bits."""

    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words, seed) for t in texts], np.uint64)
                         .view(np.int64))

    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: int) -> list[int]:
    """All masks with exactly ``bits`` bits set."""
    return [_signed(sum(1 << b for b in c)) for c in combinations(range(BITS), bits)]


def _near_some(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that may have another within ``max_bits``.

    In 2 x ``max_bits`` equal blocks, two such fingerprints agree on half of the blocks at
    least. So those which share no half of their blocks with another one can be left out.
    """
    blocks = np.array_split(np.arange(BITS), 2 * max_bits)
    masks = [_signed(sum(1 << int(b) for block in chosen for b in block))
             for chosen in combinations(blocks, max_bits)]
    keys = spread(fingerprints).select(
        "fp", F.explode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("key"))
    shared = (keys.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .where("low < high").select("key"))
    return keys.join(shared, "key", "left_semi").select("fp").distinct()


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a``, ``b``: links that connect all fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has one column ``fp`` of distinct signed longs. Every one emits all values
    within half of ``max_bits``; two fingerprints are that near exactly if they emit a common
    value. Those meeting at one value are near each other, so links to the smallest of them
    replace their pairs, and there are never more of them than values in the ball, however many
    copies the corpus has. With an odd ``max_bits`` each emits the larger half as well, and a value
    links what is farther from it only to what is nearer.
    """
    if max_bits < 1:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    half, odd = divmod(max_bits, 2)
    near = [m for bits in range(half + 1) for m in _flips(bits)]
    far = _flips(half + 1) if odd else []
    kept = cut_lineage(spread(_near_some(fingerprints, max_bits)))

    def emit(masks: list[int]) -> DataFrame:
        return kept.select("fp", F.explode(F.transform(
            F.lit(masks), lambda m: F.col("fp").bitwiseXOR(m))).alias("value"))

    emitted = emit(near).withColumn("inner", F.lit(True))
    if odd:
        emitted = emitted.union(emit(far).withColumn("inner", F.lit(False)))
    hub = F.min(F.when(F.col("inner"), F.col("fp"))).over(Window.partitionBy("value"))
    links = emitted.select("fp", hub.alias("hub")).where("fp != hub")
    return (links.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_bits)
            .select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint``, ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that the row reaches over fingerprints differing in at
    most ``max_bits`` bits. Null and empty texts share fingerprint 0 and so form one group with
    whatever is near it. Repeated rows stay repeated; a row with a null id keeps it and takes
    the smallest id of its group, null if there is none. An empty table gives an empty one.
    Other columns are not read.
    """
    return _grouped(docs, id_col, text_col, words, max_bits).drop("_group")


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, max_bits: int) -> DataFrame:
    """Near-duplicates with ``_group``, which tells groups apart that share their smallest id."""
    ensure_importable(docs.sparkSession)
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"),
                                   simhash_column(F.col(text_col), words).alias("fp")))
    firsts = rows.groupBy("fp").agg(F.min("id").alias("first"))
    groups = connected_components(near_links(firsts.select("fp"), max_bits))
    linked = groups.join(firsts, groups.node == firsts.fp).select("fp", "component", "first")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    moved = linked.join(smallest, "component").select("fp", "component", "component_id")
    labels = (firsts.join(moved, "fp", "left")
              .select("fp", F.coalesce("component", "fp").alias("_group"),
                      F.coalesce("component_id", "first").alias("component_id")))
    return rows.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "_group")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document left of each group that :func:`near_duplicates` finds.

    The document with the smallest id stays. Of several rows with that id, the one with the
    smallest text does; so does one row of a group in which no row has an id. Rows that share an id
    but no group each stay or go with their own.
    """
    groups = cut_lineage(_grouped(docs, id_col, text_col, words, max_bits))
    shared = groups.groupBy(id_col).count().where(f"count > 1 or {id_col} is null").select(id_col)
    shared = cut_lineage(shared)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    plain = (docs.where(F.col(id_col).isNotNull())
             .join(copies.union(shared).distinct(), id_col, "left_anti").select(docs.columns))
    # Ids don't tell these rows apart, so their texts are looked at again. As the fingerprint is never
    # null, Spark has no null filter to run on all texts before it picks these rows.
    own = "_fingerprint"
    label = groups.select(F.col("fingerprint").alias(own), "component_id", "_group").distinct()
    again = (docs.join(shared.withColumnRenamed(id_col, "_id"),
                       F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
             .withColumn(own, F.coalesce(F.lower(F.lpad(F.hex(
                 simhash_column(F.col(text_col), words)), 16, "0")), F.lit("")))
             .join(label.withColumnRenamed("component_id", "_first"), own))
    group = Window.partitionBy("_group")
    first = (again.where(F.col(id_col).eqNullSafe(F.col("_first")))
             .withColumn("_place", F.row_number().over(group.orderBy(text_col)))
             .where("_place = 1").select(docs.columns))
    return plain.unionByName(first)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents: four-word shingles, at most four bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

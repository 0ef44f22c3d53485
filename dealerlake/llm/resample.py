"""Drawing the documents that look most like a target, by importance weights of hashed features."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.positions import number_rows
from dealerlake.session import ensure_importable

# What separates words: all ASCII characters but digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, length: int,
                    buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for runs of 1 to ``length`` words each one's text and bucket.

    Only distinct words and runs are hashed. A run is known by the number of the run before its last
    word and that word's number; its CRC continues that of the shorter run.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)
    parents, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    owners = parents.filter(filled).to_numpy().astype(np.int64)
    coded = words.filter(filled).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    names = [word.encode() for word in coded.dictionary.to_pylist()]
    sums = np.array([zlib.crc32(word) for word in names], np.int64)
    found, runs = [(owners, sums[codes] % buckets)], codes
    for size in range(2, length + 1):
        inside = owners[size - 1:] == owners[: max(0, len(owners) - size + 1)]
        # Runs that cross into the next text are kept in place, so that later ones line up.
        pairs, runs = np.unique(runs[: len(inside)] * len(names) + codes[size - 1:],
                                return_inverse=True)
        sums = np.array([zlib.crc32(b" " + names[pair % len(names)], int(sums[pair // len(names)]))
                         for pair in pairs.tolist()], np.int64)
        found.append((owners[size - 1:][inside], sums[runs][inside] % buckets))
    return np.bincount(owners, minlength=len(texts)), found


def bucket_counts(docs: DataFrame, text_col: str, length: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send only their totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hits in hashed_features(batch.column(0), length, buckets)[1]:
                total += np.bincount(hits, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over its share in the raw data."""
    size, raw_all, target_all = len(raw), float(raw.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1.0) * (raw_all + size) / ((s + 1.0) * (target_all + size))))
        for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, text_col: str = "text", length: int = 2,
                    buckets: int = 10_000) -> DataFrame:
    """``docs`` with ``features``: a struct of ``n_words``, ``n_features`` and ``weight``.

    Features are all runs of 1 to ``length`` words, hashed to ``buckets``. ``weight`` is the mean of
    their gains (see :func:`bucket_gains`), rounded down: the higher, the more the text is like those of
    ``target`` and unlike the rest. Case of ASCII letters and ASCII punctuation don't matter.
    Null and empty texts have no features and weight 0. Repeated rows count each time. A column
    called ``features`` is replaced. The gains, one number for each bucket, are all that the driver
    gathers.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, text_col, length, buckets),
        bucket_counts(target, text_col, length, buckets)))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, found = hashed_features(texts, length, buckets)
        owners = np.concatenate([own for own, _ in found])
        own_gains = gains.value.take(np.concatenate([hits for _, hits in found]))
        order = np.argsort(owners, kind="stable")
        counts = np.bincount(owners, minlength=len(texts))
        weights = np.zeros(len(texts), np.int64)
        some = np.flatnonzero(counts)
        if len(some):
            starts = np.cumsum(counts) - counts
            weights[some] = np.add.reduceat(own_gains[order], starts[some]) // counts[some]
        return pa.StructArray.from_arrays([pa.array(words), pa.array(counts), pa.array(weights)],
                                          ["n_words", "n_features", "weight"])

    return docs.withColumn("features", weigh(F.col(text_col).cast("string")))


def luck(id_col: Column, seed: int) -> Column:
    """1000 times a Gumbel number that depends on the id and ``seed`` alone, rounded down.

    The highest sums of weight and luck are a draw without replacement by weight.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             percent: int = 10, least_words: int = 20, length: int = 2, buckets: int = 10_000,
             seed: int = 2024) -> DataFrame:
    """A draw of ``percent`` of the documents, more often those that are like ``target``.

    Returns for every row ``id_col``, ``n_features``, ``weight`` (see :func:`weigh_documents`),
    ``score`` (weight plus :func:`luck`) and ``rank``: 1, 2, 3... by falling score for the
    drawn, null for others. Only documents with ``least_words`` words take part; ties go to the
    smaller id, a null id first. Rows that repeat an id take part one by one. The same rows give the
    same draw, however they are partitioned.
    """
    weighed = weigh_documents(docs.select(F.col(id_col), F.col(text_col)), target, text_col, length,
                              buckets)
    rows = weighed.select(
        F.col(id_col), "features.*",
        (F.col("features.weight") + luck(F.col(id_col), seed)).alias("score"))
    ready = (F.col("n_words") >= least_words).cast("int")
    # Those that may be drawn come first, so a row's place is its rank.
    ranked = number_rows(rows.withColumn("ready", ready),
                         [-F.col("ready"), -F.col("score"), F.col(id_col)])
    drawn = ranked.agg(F.floor(F.coalesce(F.sum("ready"), F.lit(0)) * percent / 100)
                       .alias("drawn"))
    rank = F.when(F.col("pos") < F.col("drawn"), F.col("pos") + 1)
    return (ranked.join(F.broadcast(drawn), F.lit(True))
            .select(id_col, "n_features", "weight", "score", rank.cast("long").alias("rank")))


def resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their single words are like the benchmark's."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"),
                    spark.read.parquet(f"{folder}/benchmark.parquet"), length=1)

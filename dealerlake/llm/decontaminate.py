"""Documents that contain passages of benchmark items, copied or edited."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.words import word_hashes
from dealerlake.session import ensure_importable

# Seeds of an item that a passage must have before the two are aligned.
SEEDS = 4


def alignment_score(passage: np.ndarray, item: np.ndarray, miss: float = 0.5) -> tuple[float, int]:
    """Best Smith-Waterman score of two word sequences, and where in ``passage`` it ends.

    A matching word adds 1; a changed, missing or added one costs ``miss``.
    """
    steps = miss * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        new = np.maximum(row - miss, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -miss))
        # Words added to the passage: the best start to the left, less the way from there.
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def word_places(item: np.ndarray) -> dict[int, int]:
    """For each word of an item, a number whose bits tell where it stands."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    return dict(places)


def words_in_order(passage: list[int], places: dict[int, int], size: int) -> int:
    """Most words that a passage and an item of ``size`` words share in the same order.

    The item's row of the usual table is kept in the bits of one number.
    """
    full = rest = (1 << size) - 1
    for word in passage:
        if word in places:
            hit = rest & places[word]
            rest = (rest + hit | rest - hit) & full
    return size - rest.bit_count()


@dataclass
class Items:
    """Benchmark items with the rare words by which their copies are looked for.

    A copy that scores ``min_score`` has lost at most the share ``1 - min_score`` of the item's words,
    whatever was changed, left out or put between. So it still has ``SEEDS`` of that many and
    ``SEEDS`` more words, and the item's rarest words serve best: common phrases lead nowhere.
    """

    ids: list[int]
    words: list[np.ndarray]
    min_score: float
    least: float
    miss: float

    def choose_seeds(self, vocabulary: np.ndarray, counts: np.ndarray) -> None:
        """Pick each item's seeds, given how often the documents have each word."""
        self.places = [word_places(own) for own in self.words]
        sizes = np.array([len(own) for own in self.words])
        wanted = np.maximum(self.min_score * sizes, self.least)
        lost = np.floor(sizes - wanted).astype(np.int64)
        self.needed = np.minimum(SEEDS, sizes - lost)
        # Words between the first and the last of a copy, those put in between included.
        self.reach = sizes + np.floor((sizes - wanted) / self.miss).astype(np.int64)
        seeds, owners = [], []
        for item, own in enumerate(self.words):
            frequency = counts[np.searchsorted(vocabulary, own)]
            rarest = np.argsort(frequency, kind="stable")[: lost[item] + self.needed[item]]
            seeds.append(own[rarest])
            owners.append(np.full(len(rarest), item))
        seeds, owners = np.concatenate(seeds), np.concatenate(owners)
        order = np.argsort(seeds, kind="stable")
        self.owners = owners[order]
        self.seeds, self.starts, self.counts = np.unique(seeds[order], return_index=True,
                                                         return_counts=True)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``item``, ``start``, ``end`` of the passages that have enough of an item's seeds."""
        at = np.minimum(np.searchsorted(self.seeds, words), len(self.seeds) - 1)
        places = np.flatnonzero(self.seeds[at] == words)
        at = at[places]
        # Each hit counts for all items that have the word as a seed.
        repeats = self.counts[at]
        first = np.cumsum(repeats) - repeats
        owners = self.owners[np.arange(repeats.sum()) + np.repeat(self.starts[at] - first, repeats)]
        places = np.repeat(places, repeats)
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], places[order]
        last = np.arange(len(owners)) + self.needed[owners] - 1
        fits = last < len(owners)
        last = np.minimum(last, len(owners) - 1)
        fits &= (owners[last] == owners) & (places[last] - places < self.reach[owners])
        passage = None
        for hit in np.flatnonzero(fits).tolist():
            item, reach = int(owners[hit]), int(self.reach[owners[hit]])
            start, end = max(0, int(places[last[hit]]) - reach), int(places[hit]) + reach
            if passage and passage[0] == item and start <= passage[2]:
                passage = item, passage[1], end
            else:
                if passage:
                    yield passage
                passage = item, start, end
        if passage:
            yield passage

    def leaks(self, text: str | None) -> list[tuple[int, float, int]]:
        """``item_id``, ``score``, ``end_word`` for each item that a text contains."""
        words, best = word_hashes(text), {}
        if not len(words):
            return []
        listed = words.tolist()
        for item, start, end in self.candidates(words):
            own, places = self.words[item], self.places[item]
            wanted = max(self.min_score * len(own), self.least)
            # Only words that both have in the same order can add to the score; chance finds end here.
            if words_in_order(listed[start:end], places, len(own)) < wanted:
                continue
            score, last = alignment_score(words[start:end], own, self.miss)
            if score >= wanted:
                best[item] = max(best.get(item, (0.0, 0)), (score / len(own), start + last))
        return [(self.ids[item], *found) for item, found in sorted(best.items())]


def _word_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often all texts together have each word of the sorted ``vocabulary``."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(known.value), np.int64)
        for frame in frames:
            for text in frame["text"]:
                words = word_hashes(text)
                at = np.minimum(np.searchsorted(known.value, words), len(total) - 1)
                total += np.bincount(at[known.value[at] == words], minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"place": used, "n": total[used]})

    rows = (texts.mapInPandas(count, "place long, n long").groupBy("place")
            .agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(vocabulary), np.int64)
    counts[rows["place"]] = rows["n"]
    return counts


def mark_leaks(docs: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
               min_score: float = 0.5, least: float = 5, miss: float = 0.5,
               block_words: int = 2_000_000) -> DataFrame:
    """``docs`` with ``leaks``: an array of ``item_id``, ``score``, ``end_word`` of contained items.

    Passages of a document that have several of an item's rarest words are aligned with the item word by
    word. ``score`` is the alignment's score (see :func:`alignment_score`) over the item's words, 1 for
    an exact copy; items are returned from ``min_score`` on, if at least ``least`` of their words are
    matched net of edits. Every copy with such a score is found, however it was edited and whatever other
    documents contain.

    Case and ASCII punctuation don't matter. A null or empty text has an empty array, items that are
    null or have fewer than ``least`` words are in no text. Rows are judged one by one, with or without
    an id, and stay where they are; a column called ``leaks`` is replaced. Item ids must be whole numbers.
    The items travel to the documents, in blocks of about ``block_words`` words: a benchmark
    beyond that takes more passes over the documents.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    items = items.select(F.col(item_col).cast("long").alias("item"),
                         F.col(text_col).alias("text")).dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # A word has two characters at least, its blank included.
    blocks = math.ceil(chars / 2 / block_words)
    texts, found = docs.select(F.col(text_col).alias("text")), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        words = [(row.item, word_hashes(row.text)) for row in rows]
        words = [(item, own) for item, own in words if len(own) >= max(least, 1)]
        if not words:
            continue
        own = Items([i for i, _ in words], [w for _, w in words], min_score, least, miss)
        vocabulary = np.unique(np.concatenate(own.words))
        own.choose_seeds(vocabulary, _word_counts(texts, vocabulary))
        found.append(_leaks_column(own, spark)(F.col(text_col)))
    none = F.array().cast("array<struct<item_id: long, score: double, end_word: long>>")
    return docs.withColumn("leaks", F.concat(*found) if found else none)


def _leaks_column(items: Items, spark: SparkSession):
    known = spark.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id: long, score: double, end_word: long>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": item, "score": score, "end_word": end}
                           for item, score, end in known.value.leaks(text)] for text in texts],
                         dtype=object)

    # So marked, it isn't run once more by filters on its own result.
    return leaks.asNondeterministic()


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
               item_col: str = "item_id", text_col: str = "text", **limits: float) -> DataFrame:
    """``id_col``, ``item_col``, ``score``, ``end_word``: a row for each item in each document.

    Documents are judged by :func:`mark_leaks`, which also explains the ``limits``. Rows that repeat an
    id or have none give rows of their own.
    """
    marked = mark_leaks(docs.select(F.col(id_col), F.col(text_col)), items, item_col, text_col, **limits)
    return marked.select(id_col, F.explode("leaks").alias("leak")).select(
        id_col, F.col("leak.item_id").alias(item_col), "leak.score", "leak.end_word")


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that leaks a benchmark item, with the item and how much of it."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))

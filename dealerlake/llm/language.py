"""Language identification for texts that may mix languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import ensure_importable

UNKNOWN = "und"
# First code points of Unicode's letter blocks, with the script written from there on.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"),
    (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"),
    (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"),
    (0x3130, "Hangul"), (0x3190, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"), (0x32000, "other"),
]
NAMES = sorted({name for _, name in SCRIPTS})
FEATURES = 1 << 16
# Letters handled at once, which bounds a task's memory.
LETTERS = 1 << 19
IMPOSSIBLE = -30.0


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point whether it is a letter, and the number of its script."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    starts = [start for start, _ in SCRIPTS]
    script = np.repeat([NAMES.index(name) for _, name in SCRIPTS],
                       np.diff([*starts, 0x110000])).astype(np.uint8)
    return letters, script


@dataclass(frozen=True)
class Words:
    """The letters of some texts, grouped in words: ``first`` letter and ``text`` of each."""
    features: np.ndarray
    script: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Runs of letters, and for each letter a number for it and its two neighbours."""
    letters, script = _tables()
    joined = "\n".join(texts).lower() if len(texts) > 1 else texts[0].lower()
    # Lower-casing can lengthen a text, so the bounds come from the result.
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = [len(t.lower()) + 1 for t in texts]
    at = np.flatnonzero(letters[points])
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[at + 1] = points[at]
    mixed = (padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA77)
             ^ padded[at + 2] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    features = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    bounds = np.cumsum(sizes)
    text = np.searchsorted(bounds, at[first], side="right")
    start = at[first] - (bounds - sizes)[text]
    return Words(features, script[points[at]], first, start,
                 np.diff(first, append=len(at)), text)


def batches(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Positions and texts, shortest first, in groups of a bounded number of characters."""
    lengths = texts.str.len().to_numpy()
    group: list[int] = []
    size = 0
    for i in np.argsort(lengths, kind="stable"):
        if group and size + lengths[i] > LETTERS:
            yield np.array(group), texts.iloc[group].tolist()
            group, size = [], 0
        group.append(int(i))
        size += lengths[i]
    if group:
        yield np.array(group), texts.iloc[group].tolist()


@dataclass(frozen=True)
class LanguageModel:
    """What letters and their neighbours say about each language.

    ``weights[feature, language]`` is a log-likelihood against the average language;
    ``writes[script, language]`` tells which scripts a language is written in.
    """
    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def spans(self, texts: list[str], switch_penalty: float) -> tuple[Words, np.ndarray]:
        """The words and the number of each word's language (-1: a script none is written in).

        Viterbi over the words of all texts at once: a text's path may change its language
        before any word at the price of ``switch_penalty``.
        """
        words = split_words(texts)
        count = len(words.first)
        if not count:
            return words, np.zeros(0, np.int64)
        scores = np.add.reduceat(self.weights[words.features], words.first, axis=0)
        possible = self.writes[words.script[words.first]]
        known = possible.any(axis=1)
        scores = np.where(possible | ~known[:, None], scores * known[:, None], IMPOSSIBLE)
        sizes = np.bincount(words.text, minlength=len(texts))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        came = np.empty((count, len(self.languages)), np.int16)
        own = np.arange(len(self.languages), dtype=np.int16)
        total = np.zeros((len(texts), len(self.languages)), np.float32)
        for t, n in enumerate(active.tolist()):
            at, before = starts[:n] + t, total[:n]
            best = before.argmax(axis=1)
            moved = before[np.arange(n), best][:, None] - switch_penalty
            came[at] = np.where(before >= moved, own, best[:, None])
            total[:n] = np.maximum(before, moved) + scores[at]
        label = total.argmax(axis=1)
        path = np.empty(count, np.int64)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            path[at] = label[:n]
            label[:n] = came[at, label[:n]]
        return words, np.where(known, path, -1)

    def label(self, texts: pd.Series, switch_penalty: float) -> pd.DataFrame:
        """``lang_pred``, ``score`` and ``spans`` of each text."""
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for rows, group in batches(texts.fillna("")) if self.languages else ():
            words, path = self.spans(group, switch_penalty)
            if not len(path):
                continue
            shape = len(group), len(self.languages)
            letters = np.zeros(shape)
            np.add.at(letters, (words.text[path >= 0], path[path >= 0]), words.length[path >= 0])
            written = np.bincount(words.text, words.length, len(group))
            best = letters.argmax(axis=1)
            has = written > 0
            languages[rows[has]] = np.array(self.languages, object)[best[has]]
            scores[rows[has]] = letters[np.arange(len(group)), best][has] / written[has]
            turns = np.flatnonzero((np.diff(path, prepend=-2) != 0)
                                   | (np.diff(words.text, prepend=-1) != 0))
            last = np.append(turns[1:], len(path)) - 1
            ends = words.start[last] + words.length[last]
            for i, end in zip(turns.tolist(), ends.tolist(), strict=True):
                spans[rows[words.text[i]]].append({
                    "start": int(words.start[i]), "end": end,
                    "lang": self.languages[path[i]] if path[i] >= 0 else UNKNOWN})
        return pd.DataFrame({"lang_pred": languages, "score": scores, "spans": spans})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_rows: int = 2000) -> LanguageModel:
    """Fit a model on whole texts with a language.

    Of a language with over ``sample_rows`` texts about so many are used, picked by a hash of the
    text; what is collected has a fixed size for each language. Null texts and languages are left
    out. Without any rows the model knows no language and calls everything ``und``.
    """
    ensure_importable(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32),
                             np.zeros((len(NAMES), 0), bool))
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.lit(None)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(sample_rows / n)).otherwise(share)
    width = FEATURES + len(NAMES)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(languages), width), np.int64)
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                row = sums[languages.index(lang)]
                for _, group in batches(texts):
                    words = split_words(group)
                    row[:FEATURES] += np.bincount(words.features, minlength=FEATURES)
                    row[FEATURES:] += np.bincount(words.script, minlength=len(NAMES))
        lang, feature = np.nonzero(sums)
        yield pd.DataFrame({"lang": lang, "feature": feature, "n": sums[lang, feature]})

    found = (rows.where(picked < share).mapInPandas(count, "lang int, feature int, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    sums = np.zeros((len(languages), width))
    sums[found["lang"], found["feature"]] = found["n"]
    scripts = sums[:, FEATURES:]
    rates = sums[:, :FEATURES] + 0.5
    rates = np.log(rates / rates.sum(axis=1, keepdims=True))
    writes = scripts >= 0.02 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, (rates - rates.mean(axis=0)).T.astype(np.float32).copy(),
                         (writes & (scripts > 0)).T.copy())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      switch_penalty: float = 6.0) -> DataFrame:
    """``docs`` with ``language``: a struct of ``lang_pred``, ``score`` and ``spans``.

    The script of each word leaves some languages; a path through all words then labels spans
    (character ``start``, ``end`` and ``lang``), changing language only where the words outweigh
    ``switch_penalty``. ``lang_pred`` is the language of most letters and ``score`` their share
    of all letters. A null text or one without letters is ``und`` with score 0. A text whose
    script belongs to no known language has an arbitrary language and score 0. Repeated rows get
    the same answer; a column called ``language`` is replaced.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, "
                  "spans array<struct<start: int, end: int, lang: string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        return shared.value.label(texts, switch_penalty)

    return docs.withColumn("language", label(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all ids that models aren't fitted on, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "language.lang_pred",
                    "language.score"))

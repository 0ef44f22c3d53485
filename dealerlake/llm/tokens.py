"""Exact token counts of every beginning of a text, for limits, truncation and budgets."""

from __future__ import annotations

import math
import os
from array import array
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import ensure_importable

# How SentencePiece writes a blank.
BLANK = "▁"
# Remembered chunks and pairs of tokens; each store starts anew when it is full.
REMEMBERED = 600_000


def _neighbours(text: str) -> np.ndarray:
    """A number of 20 bits for each two characters that stand side by side."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (codes[:-1] * np.uint32(0x3D4D51CB) + codes[1:]) & np.uint32(0xFFFFF)


@dataclass
class PrefixCounter:
    """Counts the tokens of all prefixes of a text in one pass, without encoding any of them.

    The encoding of a prefix is that of a shorter prefix plus one last token, and it is right
    exactly if that token and the one before it, encoded together, stay these two. So one token is
    kept for each position, and every position looks back at most the length of the longest piece.
    """

    scores: dict[str, float]
    dummy_prefix: bool = True
    _ends: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)
    _pairs: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)
    _chunks: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # Lengths of the pieces that end with three given characters, the longest first.
        ends = defaultdict(set)
        for piece in self.scores:
            ends[piece[-3:]].add(len(piece))
        for end, lengths in ends.items():
            lengths |= {n for n in (1, 2) if end[-n:] in self.scores} | {1}
            self._ends[end] = tuple(sorted(lengths, reverse=True))
        self._joined = np.zeros(1 << 20, bool)
        for piece in self.scores:
            self._joined[_neighbours(piece)] = True

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text: best-scored neighbours join first, the leftmost of equals."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                own = score(parts[i] + parts[i + 1])
                if own is not None and own > best:
                    best, at = own, i
            if at < 0:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _chunk(self, chunk: str) -> bytes:
        scores, ends, pairs = self.scores, self._ends, self._pairs
        tokens, counts = [""], [0]
        for end in range(1, len(chunk) + 1):
            for length in ends.get(chunk[end - 3: end] if end > 2 else chunk[:end], (2, 1)):
                start = end - length
                token = chunk[start:end] if start >= 0 else ""
                if token not in scores and length > 1:
                    continue
                last = tokens[start]
                follows = pairs.get((last, token))
                if follows is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    follows = self.merge(last + token) == ([last, token] if last else [token])
                    pairs[last, token] = follows
                if follows:
                    break
            tokens.append(token)
            # A character that no piece has becomes one token for each of its bytes.
            own = 1 if length > 1 or token in scores else len(token.encode())
            counts.append(counts[start] + own)
        return array("i", counts[1:]).tobytes()

    def prefixes(self, text: str | None) -> np.ndarray:
        """For each k from 1 on, the number of tokens of the text's first k characters."""
        if not text:
            return np.zeros(0, np.int32)
        text = (BLANK if self.dummy_prefix else "") + text.replace(" ", BLANK)
        # No token spans two neighbours that no piece has side by side, so the text falls apart there.
        cuts = np.flatnonzero(~self._joined[_neighbours(text)]) + 1
        edges, found = [0, *cuts.tolist(), len(text)], []
        for start, end in zip(edges, edges[1:]):
            chunk = text[start:end]
            counts = self._chunks.get(chunk)
            if counts is None:
                counts = self._chunk(chunk)
                if len(self._chunks) >= REMEMBERED:
                    self._chunks.clear()
                if len(chunk) <= 64:
                    self._chunks[chunk] = counts
            found.append(counts)
        every = np.frombuffer(bytearray().join(found), np.int32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // every.itemsize
        totals = np.cumsum(every[np.cumsum(sizes) - 1], dtype=np.int32)
        every[sizes[0]:] += np.repeat(totals[:-1], sizes[1:])
        return every[1:] if self.dummy_prefix else every


def load_counter(model_file: str) -> PrefixCounter:
    """A counter for a SentencePiece BPE model with byte fallback that leaves texts as they are.

    Other kinds of models raise ``ValueError``: their tokens can't be counted this way.
    """
    from sentencepiece import sentencepiece_model_pb2 as protocol

    model = protocol.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    kinds, rules = protocol.ModelProto.SentencePiece, model.normalizer_spec
    pieces = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
    if (model.trainer_spec.model_type != protocol.TrainerSpec.BPE
            or not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.escape_whitespaces
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
        raise ValueError(f"{model_file}: not a plain BPE model with byte fallback")
    return PrefixCounter(pieces, rules.add_dummy_prefix)


def count_prefixes(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``prefix_tokens``: element k is the token count of the first k characters.

    Counts are those of the model's own library, without begin and end tokens; the names of special
    tokens in a text are ordinary text. Longer prefixes can have fewer tokens. A null or empty text
    has an empty array. Repeated rows stay; a column called ``prefix_tokens`` is replaced. The model
    is read where the job starts and sent to the workers.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    counter = spark.sparkContext.broadcast(load_counter(model_file))

    @F.pandas_udf("array<int>")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.value.prefixes(text) for text in texts], dtype=object)

    return docs.withColumn("prefix_tokens", count(F.col(text_col)))


def token_count(prefix_tokens: Column, length: Column | int | None = None) -> Column:
    """Tokens of the first ``length`` characters, or of the whole text."""
    if length is None:
        length = F.size(prefix_tokens)
    else:
        length = F.least(F.lit(length), F.size(prefix_tokens))
    return F.coalesce(F.get(prefix_tokens, length - 1), F.lit(0))


def fitting_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Characters of the longest beginning of the text that has at most ``budget`` tokens."""
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= F.lit(budget)))
    place = F.array_position(fits, True)
    return F.when(place > 0, F.size(prefix_tokens) - place + 1).otherwise(0).cast("int")


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """The longest beginning of ``text`` that has at most ``budget`` tokens."""
    return F.substring(text, F.lit(1), fitting_length(prefix_tokens, budget))


def token_counts_job(spark: SparkSession, folder: str, model_file: str | None = None,
                     limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Without ``model_file``, the 32k SentencePiece model in the folder ``TOKENIZER_DIR`` counts.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokens = token_count(F.col("prefix_tokens")).cast("long")
    return (count_prefixes(docs, model_file)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    .alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

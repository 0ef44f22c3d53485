"""Passwords, access keys and other secrets in texts."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import ensure_importable

# Kinds with a fixed form: pattern, and the group that needs a number of characters.
FORMS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                          r"""["']?([A-Za-z0-9+/_.=-]+))"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
KINDS = [*FORMS, RANDOM]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes with the bits per character from which a window of them looks random.
CLASSES = [(re.compile(r"[0-9a-fA-F]+"), 3.2), (re.compile(r"[A-Za-z0-9]+"), 3.8),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9)]
# Harmless strings that look random: UUIDs, alphabets and sample keys, and paths or names whose
# parts are words with short numbers.
ALLOWED = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(abcdefghijklm|0123456789|example|sample|placeholder).*",
    r"([A-Za-z]*[0-9]{0,4}[_/=+-])*[A-Za-z]*[0-9]{0,4}",
)
# A word or name of letters and a short number, between other characters than these.
PLAIN = re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*|[A-Z]+)[0-9]{0,4}(?![A-Za-z0-9])")
_TERMS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def looks_random(text: str, least: float) -> bool:
    """Whether some window of ``text`` has ``least`` bits of Shannon entropy per character.

    The window's character counts and their sum of n log n change by one character in and one
    out, so the cost doesn't depend on its width.
    """
    counts: dict[str, int] = {}
    total = 0.0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= least:
                return True
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _TERMS[n - 1] - _TERMS[n]
    return False


def _without(start: int, end: int, spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """What sorted ``spans`` leave of the range from ``start`` to ``end``."""
    rest = []
    for a, b in spans:
        if a < end and start < b:
            if start < a:
                rest.append((start, a))
            start = max(start, b)
    return [*rest, (start, end)] if start < end else rest


def _key_like(word: str) -> bool:
    # Words of letters alone or digits alone aren't keys.
    if len(word) < WINDOW or word.isalpha() or not re.search("[0-9]", word) or word.isdigit():
        return False
    return any(looks_random(run.group(), least) for form, least in CLASSES
               for run in form.finditer(word)
               if len(run.group()) >= WINDOW and not run.group().isalpha()
               and not run.group().isdigit())


def _not_allowed(text: str, start: int, end: int,
                 allowed: Sequence[re.Pattern]) -> list[tuple[int, int]]:
    """The parts of a range that no pattern fits.

    If a pattern also fits a plain word of the range alone, as in ``sample_key=...``, that word
    doesn't excuse what stands beside it.
    """
    parts = [(start, end)]
    for p in allowed:
        rest = []
        for a, b in parts:
            if not p.fullmatch(text, a, b):
                rest.append((a, b))
                continue
            words = [m.span() for m in PLAIN.finditer(text, a, b) if p.fullmatch(text, *m.span())]
            rest += [part for part in _without(a, b, words) if not p.fullmatch(text, *part)]
        parts = rest
    return parts


def find_secrets(text: str | None, allowed: Sequence[re.Pattern]) -> list[tuple[int, int, int]]:
    """``start``, number of the kind, ``end`` of each secret, in order."""
    text = text or ""
    found = [(m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(FORMS.values())
             for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    taken = sorted((start, end) for start, _, end in found)
    for m in CANDIDATE.finditer(text):
        for part in _without(*m.span(), taken):
            if _key_like(text[slice(*part)]):
                found += [(start, len(FORMS), end)
                          for start, end in _not_allowed(text, *part, allowed)
                          if _key_like(text[start:end])]
    return sorted(found)


def scan_secrets(docs: DataFrame, text_col: str = "text",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start``, ``end`` in characters.

    ``assign`` is a value given to a password-like name, ``access`` a cloud access key, ``hex`` a
    long hexadecimal number. ``random`` is any other long word, or what the first three kinds leave
    of it, whose characters are spread like those of a generated key and that no pattern of
    ``allowed`` fits as a whole. A pattern that fits a plain word beside the key doesn't excuse the
    key. Spans of the first three kinds may overlap each other. A null or empty text has an empty array. A column
    called ``secrets`` is replaced.
    """
    ensure_importable(docs.sparkSession)
    patterns = [re.compile(p) for p in allowed]

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[kind], "start": start, "end": end}
                           for start, kind, end in find_secrets(text, patterns)]
                          for text in texts], dtype=object)

    return docs.withColumn("secrets", scan(F.col(text_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]",
                   allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; null texts stay null."""
    ensure_importable(docs.sparkSession)
    patterns = [re.compile(p) for p in allowed]

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in find_secrets(text, patterns):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn(text_col, redact(F.col(text_col)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts, all spans, and a digest of those of fixed form."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256)
        .alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))

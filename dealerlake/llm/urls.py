"""Allowing and blocking URLs by rules and lists kept in a memory-mapped index."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Mapping
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import ensure_importable

ENTRY = np.dtype([("key", "<u8"), ("start", "<i8"), ("end", "<i8"), ("verdict", "u1")])
ALLOW, BLOCK, LISTED = 1, 2, 3


def write_index(rules: Mapping[str, str], blocked: Iterable[str], folder: str, name: str) -> None:
    """Entries sorted by the 64-bit xxHash of their text, and beside them the texts."""
    texts = [(t, ALLOW if v == "allow" else BLOCK) for t, v in rules.items()]
    texts += [(t, LISTED) for t in blocked]
    raw = [t.encode() for t, _ in texts]
    ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
    entries = np.zeros(len(texts), ENTRY)
    entries["key"] = [xxhash.xxh64_intdigest(t) for t in raw]
    entries["start"][1:], entries["end"] = ends[:-1], ends
    entries["verdict"] = [v for _, v in texts]
    np.save(os.path.join(folder, f"{name}.npy"), np.sort(entries, order="key"))
    with open(os.path.join(folder, f"{name}.txt"), "wb") as out:
        out.write(b"".join(raw) or b"\n")
    lengths = sorted({len(t) - t.find("/") if "/" in t else 0 for t, _ in texts})
    np.save(os.path.join(folder, f"{name}-paths.npy"), np.array(lengths, np.int64))


class UrlIndex:
    """An index opened from its files; only the pages that are looked at take memory."""

    def __init__(self, folder: str, name: str) -> None:
        self.entries = np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
        self.texts = np.memmap(os.path.join(folder, f"{name}.txt"), np.uint8, "r")
        self.lengths = np.load(os.path.join(folder, f"{name}-paths.npy")).tolist()

    def find(self, texts: list[str]) -> np.ndarray:
        """What each text is in the index: 0 for none, or its kind of entry."""
        raw = [t.encode() for t in texts]
        keys = np.array([xxhash.xxh64_intdigest(t) for t in raw], np.uint64)
        found = np.zeros(len(texts), np.uint8)
        own = self.entries["key"]
        places = np.searchsorted(own, keys)
        for i in np.flatnonzero(places < len(own)):
            at = places[i]
            while at < len(own) and own[at] == keys[i]:
                _, start, end, verdict = self.entries[at]
                # Other texts may share the key. A rule goes before a listing of the same text.
                if self.texts[start:end].tobytes() == raw[i] and verdict != found[i]:
                    found[i] = verdict if not found[i] else min(found[i], verdict)
                at += 1
        return found

    def judge(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        """``rule`` and ``verdict`` of each pair."""
        texts: list[str] = []
        owners: list[int] = []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            starts = [path[:n] for n in self.lengths if n <= len(path)]
            while True:
                texts += [host + start for start in starts]
                owners += [i] * len(starts)
                _, dot, host = host.partition(".")
                if not dot:
                    break
        kinds = self.find(texts)
        rules: list[str | None] = [None] * len(hosts)
        verdicts = ["allow"] * len(hosts)
        for at in np.flatnonzero(kinds):
            i, text, kind = owners[at], texts[at], kinds[at]
            if kind == LISTED:
                if rules[i] is None:
                    verdicts[i] = "block"
            elif rules[i] is None or len(text) > len(rules[i]):
                rules[i], verdicts[i] = text, "allow" if kind == ALLOW else "block"
        return pd.DataFrame({"rule": rules, "verdict": verdicts}, dtype=object)


@cache
def _opened(name: str) -> UrlIndex:
    return UrlIndex(SparkFiles.getRootDirectory(), name)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], blocked: Iterable[str] = (),
               url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Rules and list entries are a host and the start of a path (``example.org/en/``). They fit the
    host with all its subdomains. The longest fitting rule decides (``allow`` or ``block``);
    without any, a URL that some entry of ``blocked`` fits is blocked and all others are allowed.
    Null URLs and those without ``://`` have an empty host and path, and are allowed.

    Every executor gets the index as files and maps them into memory, so a long list needs disk,
    not memory. It is written once from what the caller holds. Columns of the same names are
    replaced.
    """
    spark = pages.sparkSession
    ensure_importable(spark)
    name, folder = f"urls-{uuid.uuid4().hex}", tempfile.mkdtemp(prefix="dealerlake-urls-")
    write_index(rules, blocked, folder, name)
    for file in sorted(os.listdir(folder)):
        spark.sparkContext.addFile(os.path.join(folder, file))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return _opened(name).judge(hosts, paths)

    url = F.col(url_col)
    return (pages.withColumns({"host": host_of(url), "path": path_of(url)})
            .withColumn("rule", judge("host", "path"))
            .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")}))


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
# Hosts that serve advertising, gambling, adult content or spam.
BLOCKED = [f"{host}.example.{top}/" for host in (
    "adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")]


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES, BLOCKED).select("page_id", "host", "path", "rule", "verdict")

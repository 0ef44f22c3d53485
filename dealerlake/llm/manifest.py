"""Merkle trees over datasets: one digest for all rows, and a short proof for each row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.positions import number_rows
from dealerlake.session import ensure_importable

SIBLINGS = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """A row's digest: SHA-256 of its values, each as byte count, colon and text, or - if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's ``digest`` and its proof."""
    return F.aggregate(siblings, digest,
                       lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all digests of a proof, from the row's level to the root's."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""),
                  256)


def _join(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], whole: bool, arity: int, levels: int) -> Iterator[list[str]]:
    """The nodes of an aligned subtree, level by level, the top excluded.

    A subtree that is the ``whole`` tree ends where one node is left.
    """
    for _ in range(levels):
        if whole and len(digests) == 1:
            return
        yield digests
        digests = [_join(digests[i: i + arity]) for i in range(0, len(digests), arity)]


def _stored(nodes: DataFrame, folder: str, arity: int, levels: int) -> list[str]:
    """Write every ``levels``-th level of the trees over ``nodes``; returns the levels' folders.

    ``nodes`` has ``tree``, ``pos``, ``size`` (nodes of the tree on this level) and ``digest``.
    """
    spark, span = nodes.sparkSession, arity ** levels

    def top(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("pos")
        size, digests = int(frame["size"].iloc[0]), frame["digest"].tolist()
        for level in _levels(digests, size <= span, arity, levels):
            digests = [_join(level[i: i + arity]) for i in range(0, len(level), arity)]
        return pd.DataFrame({"tree": frame["tree"].iloc[:1], "pos": int(frame["pos"].iloc[0]) // span,
                             "size": -(-size // span), "digest": digests})

    paths = [f"{folder}/level=0"]
    nodes.write.parquet(paths[0])
    while True:
        below = spark.read.parquet(paths[-1]).select("tree", "pos", "size", "digest")
        if (below.agg(F.max("size")).first()[0] or 0) <= 1:
            return paths
        paths.append(f"{folder}/level={levels * len(paths)}")
        (below.groupBy("tree", F.floor(F.col("pos") / span).alias("block"))
         .applyInPandas(top, "tree string, pos long, size long, digest string")
         .write.parquet(paths[-1]))


def _proofs(paths: list[str], above: DataFrame, arity: int, levels: int) -> DataFrame:
    """The nodes of the lowest stored level with ``siblings`` up to the root, ``subroot``, ``root``.

    ``above`` has these for the trees' tops. From level to level, each aligned subtree is rebuilt from
    its stored nodes in one task, which emits the siblings and forgets the rebuilt nodes.
    """
    spark, span = above.sparkSession, arity ** levels

    def siblings(digests: list[str], whole: bool) -> list[list[dict[str, str]]]:
        found: list[list[dict[str, str]]] = [[] for _ in digests]
        for depth, level in enumerate(_levels(digests, whole, arity, levels)):
            pairs = []
            for i in range(len(level)):
                first = i - i % arity
                pairs.append({"before": "".join(level[first:i]),
                              "after": "".join(level[i + 1: first + arity])})
            for leaf, own in enumerate(found):
                own.append(pairs[leaf // arity ** depth])
        return found

    def extend(frame: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("pos")
        rest = list(top["siblings"].iloc[0])
        own = siblings(frame["digest"].tolist(), int(frame["size"].iloc[0]) <= span)
        return (frame.drop(columns="block")
                .assign(siblings=[[*s, *rest] for s in own], subroot=top["subroot"].iloc[0],
                        root=top["root"].iloc[0]))

    for path in reversed(paths):
        nodes = spark.read.parquet(path)
        if path == paths[-1]:
            above = nodes.join(above, "tree")
            continue
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = (nodes.withColumn("block", F.floor(F.col("pos") / span)).groupBy("tree", "block")
                 .cogroup(above.select("tree", F.col("pos").alias("block"), "siblings", "subroot",
                                       "root").groupBy("tree", "block"))
                 .applyInPandas(extend, f"{schema}, siblings {SIBLINGS}, subroot string, root string"))
    return above


def prove_rows(rows: DataFrame, folder: str, order: Sequence[str], part_col: str,
               digest_col: str = "leaf", arity: int = 2, levels: int = 6) -> DataFrame:
    """``rows`` with ``siblings``, ``subroot`` and ``root``: each row's proof in a Merkle tree.

    The rows of each part (``part_col``, null included) make a tree: sorted by ``order`` and
    their digests, every ``arity`` neighbours get a common digest, level by level, until one is left, the
    part's ``subroot``. The subroots, null first and then by the bytes of the part's name, make
    the ``root`` in the same way. :func:`fold` leads from a row's digest over ``siblings`` to it.

    Only the digests and every ``levels``-th level above them are kept, as tables in ``folder``,
    which must be new and shared by the cluster; proofs rebuild the levels between them. A task holds
    ``arity ** levels`` nodes at a time. Repeated rows are leaves of their own. A table without rows
    has no proofs. Columns called ``siblings``, ``subroot`` or ``root`` are replaced; ``rows`` should
    bring only the columns wanted in the result.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    kept = [c for c in rows.columns if c not in ("siblings", "subroot", "root")]
    # Names start with a mark, so a null part has one too and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*kept).alias("row"), tree.alias("tree"),
                         F.col(digest_col).alias("digest"))
    leaves = number_rows(leaves, [*[F.col("row")[c] for c in order], F.col("digest")], "tree")
    # One row for each part.
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    parts = _stored(leaves.join(sizes, "tree"), f"{folder}/parts", arity, levels)

    tops = spark.read.parquet(parts[-1]).select(F.col("tree").alias("part"), "digest")
    tops = number_rows(tops, [F.col("part")]).withColumn("tree", F.lit(""))
    number = tops.agg(F.count("*").alias("size"))
    whole = _stored(tops.join(number, F.lit(True)), f"{folder}/whole", arity, levels)

    root = spark.read.parquet(whole[-1]).select(
        "tree", F.array().cast(SIBLINGS).alias("siblings"), F.lit("").alias("subroot"),
        F.col("digest").alias("root"))
    above = _proofs(whole, root, arity, levels).select(
        F.col("part").alias("tree"), "siblings", F.col("digest").alias("subroot"), "root")
    return _proofs(parts, above, arity, levels).select("row.*", "siblings", "subroot", "root")

"""Random-forest regression whose training work follows the rows, not the number of tree nodes.

Rows are drawn for each tree with replacement (a Poisson weight for every row and tree). While a node
of a tree holds many rows, every task sums up its own rows and only the sums are brought together.
Rows of equal features always stay together in a tree, so they count as one row with the sums of their
weights and labels. Once a node is small enough, its rows meet in one task, which grows everything
below it. Spark ML instead lets every task send statistics of every node, which takes far longer for
deep trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.materialize import materialize
from dealerlake.session import ensure_importable

# Training rows per task, about.
FIT_ROWS = 50_000
# Nodes with at most so many drawn rows of different features are finished by one task.
NODE_ROWS = 500_000
# Some rows of a node, as arrays.
PART = "tree int, node int, bins binary, weight binary, total binary"
# Readers hold a whole row group of such arrays in memory, so the groups are small.
SMALL_GROUPS = {"parquet.block.size": 16 << 20}
# Of each node: split feature (-1: leaf), last bin that goes left, left child, mean label.
KINDS = np.int16, np.int16, np.int32, np.float64
TREE = "tree int, node int, feature binary, bin binary, left binary, value binary, gain array<double>"


def best_splits(weight: list[np.ndarray], total: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Feature, bin and gain (less squared error) of each node's best split; feature -1 if none helps.

    ``weight`` and ``total`` have, for each feature, the summed weights and labels by node and bin.
    """
    all_w, all_t = weight[0].sum(1), total[0].sum(1)
    base = all_t ** 2 / all_w
    gain, feature, at = 1e-10 * base, np.full(len(base), -1), np.zeros(len(base), int)
    for f, (w, t) in enumerate(zip(weight, total)):
        if w.shape[1] < 2:
            continue
        w, t = w.cumsum(1)[:, :-1], t.cumsum(1)[:, :-1]
        rest = all_w[:, None] - w
        some = (w > 0) & (rest > 0)
        score = np.where(some, t ** 2 / np.where(some, w, 1)
                         + (all_t[:, None] - t) ** 2 / np.where(some, rest, 1), 0) - base[:, None]
        k = score.argmax(1)
        found = score[np.arange(len(k)), k]
        better = found > gain
        gain, feature, at = (np.where(better, new, old) for new, old in ((found, gain), (f, feature), (k, at)))
    return feature, at, np.where(feature < 0, 0, gain)


def sums(slot: np.ndarray, slots: int, bins: np.ndarray, sizes: Sequence[int],
         values: np.ndarray) -> list[np.ndarray]:
    """For each feature, ``values`` summed by slot and bin."""
    return [np.bincount(slot * size + bins[:, f], values, slots * size).reshape(slots, size)
            for f, size in enumerate(sizes)]


def grow(bins: np.ndarray, total: np.ndarray, weight: np.ndarray, sizes: Sequence[int],
         depth: int) -> tuple[np.ndarray, ...]:
    """A tree of at most ``depth`` levels of splits, level by level from its root.

    ``total`` has each row's label times its weight, or the sum of these for several rows in one.
    Returns each node's split feature (-1: leaf), last bin that goes left, left child (the right one
    follows it) and mean label, and the gain by feature.
    """
    slot, slots, first, levels, gains = np.zeros(len(total), int), 1, 0, [], np.zeros(len(sizes))
    while slots:
        w, t = (sums(slot, slots, bins, sizes, v) for v in (weight, total))
        value = t[0].sum(1) / w[0].sum(1)
        feature, at, gain = best_splits(w, t)
        if len(levels) == depth:
            feature[:] = -1
        split = feature >= 0
        gains += np.bincount(feature[split], gain[split], len(sizes))
        below = 2 * (split.cumsum() - 1)
        levels.append((feature, at, np.where(split, first + slots + below, 0), value))
        kept = split[slot]
        slot, bins, total, weight = slot[kept], bins[kept], total[kept], weight[kept]
        right = bins[np.arange(len(slot)), feature[slot]] > at[slot]
        first, slots, slot = first + slots, 2 * int(split.sum()), below[slot] + right
    return *(np.concatenate(x) for x in zip(*levels)), gains


def _arrays(part, features: int) -> tuple[np.ndarray, ...]:
    """Bins, summed weights and summed labels of a part of a node's rows."""
    weight = np.frombuffer(part.weight, np.int32)
    return np.frombuffer(part.bins, np.int16).reshape(len(weight), features), weight, np.frombuffer(part.total)


class ForestModel(Model):
    """A trained forest; its ``transform`` adds the mean prediction of all trees as ``prediction``.

    ``trees`` has the arrays of ``grow`` for each tree, ``cuts`` the values between each feature's bins.
    """

    def __init__(self, spark, features: Sequence[str], cuts: list[np.ndarray], trees: list[tuple],
                 gains: np.ndarray, max_depth: int, max_bins: int):
        super().__init__()
        self.features, self.cuts, self.trees, self.gains = list(features), cuts, trees, gains
        self.max_depth, self.max_bins = max_depth, max_bins
        self._shared = spark.sparkContext.broadcast((cuts, trees))

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        return sum(len(t[0]) for t in self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gain, averaged over the trees that have any split."""
        shares = self.gains / np.maximum(self.gains.sum(1, keepdims=True), 1e-300)
        return Vectors.dense(shares.sum(0) / max(shares.sum(), 1e-300))

    @property
    def toDebugString(self) -> str:
        lines = [f"ForestModel: {self.getNumTrees} trees, {self.totalNumNodes} nodes"]
        for k, tree in enumerate(self.trees):
            lines.append(f"Tree {k}")
            lines += [f"  {i}: " + (f"{self.features[f]} <= {self.cuts[f][at]:g}: {left}, else {left + 1}" if f >= 0
                                    else f"predict {value:.9g}") for i, (f, at, left, value) in enumerate(zip(*tree))]
        return "\n".join(lines)

    def getMaxDepth(self) -> int:
        return self.max_depth

    def getMaxBins(self) -> int:
        return self.max_bins

    def getCacheNodeIds(self) -> bool:
        """Rows always keep their nodes between passes; tasks get the latest splits, never the trees."""
        return True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = self._shared

        def predict(*columns: pd.Series) -> pd.Series:
            cuts, trees = shared.value
            bins = np.column_stack([np.searchsorted(c, x) for c, x in zip(cuts, columns)])
            total, rows = np.zeros(len(bins)), np.arange(len(bins))
            for feature, at, left, value in trees:
                node, active = np.zeros(len(bins), int), rows
                while len(active := active[feature[node[active]] >= 0]):
                    here = node[active]
                    node[active] = left[here] + (bins[active, feature[here]] > at[here])
                total += value[node]
            return pd.Series(total / len(trees))

        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(*self.features))


def _cuts(train: DataFrame, features: Sequence[str], label: str, max_bins: int) -> tuple:
    """Number of rows, mean label, and the values between the bins of each feature.

    Every value of a feature has its own bin; with more than ``max_bins`` values, quantiles divide them.
    """
    shares = [i / max_bins for i in range(1, max_bins + 1)]
    rows, mean, *found = train.agg(F.count(F.lit(1)), F.avg(label), *[
        F.when(F.size(F.collect_set(f)) <= max_bins, F.collect_set(f)) for f in features]).first()
    if many := [i for i, v in enumerate(found) if v is None]:
        for i, v in zip(many, train.agg(*[F.percentile_approx(features[i], shares) for i in many]).first()):
            found[i] = v
    values = [np.unique(np.array(v, float)) for v in found]
    return rows, mean, [(v[:-1] + v[1:]) / 2 for v in values]


def _split_large(parts: DataFrame, large: list[tuple[int, int]], sizes: Sequence[int]) -> list:
    """The best split of each (tree, node) in ``large``, from sums that every task makes of its rows."""
    starts, places = np.cumsum([0, *sizes]), {key: k for k, key in enumerate(large)}

    def add(batches):
        # Of each node: weights, labels and number of rows by feature and bin.
        found = {}
        for x in batches:
            for part in x.itertuples():
                if (k := places.get((part.tree, part.node))) is not None:
                    bins, w, t = _arrays(part, len(sizes))
                    at, into = (bins + starts[:-1]).ravel(), found.setdefault(k, np.zeros((3, starts[-1])))
                    for one, v in zip(into, (w, t, np.ones(len(w)))):
                        one += np.bincount(at, np.repeat(v, len(sizes)), starts[-1])
        yield pd.DataFrame({"k": list(found), "sums": [v.tobytes() for v in found.values()]})

    def choose(key, x):
        w, t, n = ([v[None, a:b] for a, b in zip(starts, starts[1:])]
                   for v in sum(np.frombuffer(v) for v in x["sums"]).reshape(3, -1))
        (f,), (at,), (gain,) = best_splits(w, t)
        left = n[f][0, :at + 1].sum() if f >= 0 else 0.0
        return pd.DataFrame([(*key, f, at, t[0].sum() / w[0].sum(), gain, left, n[0].sum() - left)])

    return (parts.mapInPandas(add, "k int, sums binary").groupBy("k")
            .applyInPandas(choose, "k int, feature int, bin int, value double, gain double, left double, right double")
            .orderBy("k").collect())


def _move(parts: DataFrame, splits: dict[tuple[int, int], tuple[int, int]], features: int) -> DataFrame:
    """Send the rows of each split (tree, node) to its children by feature and bin; those of a leaf are done."""
    def move(batches):
        for x in batches:
            moved = []
            for part in x.itertuples(index=False):
                feature, at = splits.get((part.tree, part.node), (None, None))
                if feature is None:
                    moved.append(tuple(part))
                elif feature >= 0:
                    bins, w, t = _arrays(part, features)
                    right = bins[:, feature] > at
                    moved += [(part.tree, 2 * part.node + side, bins[i].tobytes(), w[i].tobytes(), t[i].tobytes())
                              for side, i in enumerate((~right, right)) if i.any()]
            yield pd.DataFrame(moved, columns=x.columns)

    return parts.mapInPandas(move, PART)


def _joined(top: dict[int, tuple], below: dict[int, tuple]) -> tuple[np.ndarray, ...]:
    """One tree of its first nodes and of the trees grown below them, as arrays like those of ``grow``."""
    size = len(top) + sum(len(tree[0]) for tree in below.values())
    out, places, end = tuple(np.zeros(size, k) for k in KINDS), [(1, 0)], 1
    for n, at in places:
        if n in top:
            feature, cut, value = top[n]
            tree = [feature], [cut], [end if feature >= 0 else 0], [value]
            if feature >= 0:
                places += [(2 * n, end), (2 * n + 1, end + 1)]
                end += 2
            rest = end
        else:
            feature, cut, left, value = below[n]
            tree = feature, cut, np.where(feature >= 0, left + end - 1, 0), value
            rest = end + len(feature) - 1
        for into, values in zip(out, tree):
            into[at], into[end:rest] = values[0], values[1:]
        end = rest
    return out


def fit(train: DataFrame, features: Sequence[str], label: str, trees: int, seed: int, max_depth: int,
        max_bins: int, node_rows: int = NODE_ROWS) -> ForestModel:
    """Train on all rows of ``train``, whose features and label are numbers and never NULL.

    Rows are dealt and sorted by their values, so the same rows give the same forest however they
    are stored. Every tree considers all features at each split.
    """
    spark = train.sparkSession
    ensure_importable(spark)
    rows, mean, cuts = _cuts(train, features, label, max_bins)
    sizes, features = [len(c) + 1 for c in cuts], list(features)

    def draw(batches):
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for x in batches:
            bins = np.column_stack([np.searchsorted(c, x[f]) for c, f in zip(cuts, features)]).astype(np.int16)
            drawn = rng.poisson(1.0, (len(x), trees))
            # The rows are sorted, so those that no split can part stand together.
            first = np.flatnonzero(np.r_[len(x) > 0, (bins[1:] != bins[:-1]).any(1)])
            weight = np.add.reduceat(drawn, first).astype(np.int32)
            total = np.add.reduceat(drawn * x["label"].to_numpy(float)[:, None], first)
            found = []
            for t in range(trees):
                if len(i := np.flatnonzero(weight[:, t])):
                    found.append((t, 1, bins[first[i]].tobytes(), weight[i, t].tobytes(), total[i, t].tobytes()))
            yield pd.DataFrame(found, columns=["tree", "node", "bins", "weight", "total"])

    def finish(key, x):
        bins, w, t = (np.frombuffer(b"".join(x[c]), kind) for c, kind in
                      (("bins", np.int16), ("weight", np.int32), ("total", float)))
        *tree, gain = grow(bins.reshape(len(w), -1), t, w.astype(float), sizes,
                           max_depth + 1 - int(key[1]).bit_length())
        return pd.DataFrame([(*key, *(a.astype(k).tobytes() for a, k in zip(tree, KINDS)), gain)])

    parts = (train.select(*features, F.col(label).cast("double").alias("label"))
             .repartition(rows // FIT_ROWS + 1, *features).sortWithinPartitions(*features, "label")
             .mapInPandas(draw, PART))
    # Nodes are numbered from 1 at the root; the children of n are 2n and 2n + 1.
    top, below, gains = [{} for _ in range(trees)], [{} for _ in range(trees)], np.zeros((trees, len(sizes)))
    large = []
    if rows > node_rows and train.select(*features).distinct().count() > node_rows:
        parts, large = materialize(parts, "forest-rows", **SMALL_GROUPS), [(t, 1) for t in range(trees)]
    while large:
        splits, children = {}, []
        for s in _split_large(parts, large, sizes):
            t, n = large[s.k]
            feature = s.feature if n.bit_length() <= max_depth else -1
            top[t][n] = feature, s.bin, s.value
            splits[t, n] = feature, s.bin
            if feature >= 0:
                gains[t, feature] += s.gain
                children += [(t, 2 * n + k) for k, w in enumerate((s.left, s.right)) if w > node_rows]
        parts, large = materialize(_move(parts, splits, len(sizes)), "forest-rows", **SMALL_GROUPS), children

    grown = parts.repartition(trees, "tree", "node").groupBy("tree", "node").applyInPandas(finish, TREE)
    for r in grown.collect():
        below[r.tree][r.node] = tuple(np.frombuffer(v, k) for v, k in zip(r[2:6], KINDS))
        gains[r.tree] += r.gain
    # Of very few rows, a tree may have drawn none.
    none = tuple(np.array([v], k) for v, k in zip((-1, 0, 0, mean), KINDS))
    return ForestModel(spark, features, cuts, [_joined(a, b or ({} if a else {1: none})) for a, b in zip(top, below)],
                       gains, max_depth, max_bins)

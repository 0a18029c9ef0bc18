"""Tree ensembles for the churn model, many of them fitted side by side.

A few ten thousand labelled customers settle a model of 35 inputs, so trees learn
from a bounded sample: the ``SAMPLE_ROWS`` training rows with the smallest hashes,
which is all rows of a smaller table. Spark deals the fits over the cluster:
each model, each fold of a cross-validation and each part of a forest is a piece of
work of its own, and all pieces run in one job. Scores are worked out for all
customers in Arrow batches.

Every kind of ensemble grows its trees level by level with one rule. A split is
worth what it adds to the sum over both sides of (sum of ``pull``)^2 / (sum of
``mass``). With labels and weights that is the fall of Gini impurity, with residuals
the fall of their variance, with gradients and curvatures the second-order gain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that trees learn from at most.
SAMPLE_ROWS = 50_000
#: Parts of a forest that are grown apart.
FOREST_PARTS = 8
#: Counts held at once while a level is searched.
CELLS = 1 << 20
#: Nodes of so few rows count only the bins that they fill.
SMALL = 32
LEARNT = "work long, tree long, feature array<long>, threshold array<double>, child array<long>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class Settings:
    """How an ensemble is grown; ``kind`` is forest, drawn, gradient, curvature or stumps."""

    kind: str
    trees: int
    depth: int
    min_split: int = 2
    min_leaf: int = 1
    rate: float = 0.1
    share: float = 1.0
    balanced: bool = False
    seed: int = 42


@dataclass
class Tree:
    """Nodes in order of depth; ``child`` is the left one, the right one follows it, and 0 marks a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row ends in."""
        at, row = np.zeros(len(x), np.int64), np.arange(len(x))
        while (inner := self.child[at] > 0).any():
            right = x[row, self.feature[at]] > self.threshold[at]
            at = np.where(inner, self.child[at] + right, at)
        return at


class Inputs:
    """Training inputs, also as numbers of bins between at most 254 cuts each."""

    def __init__(self, x: np.ndarray, bins: int = 255) -> None:
        self.x = x
        self.cuts = np.full((x.shape[1], bins), np.inf)
        self.bin = np.zeros(x.shape, np.int64)
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            cuts = (values[1:] + values[:-1]) / 2
            if len(cuts) >= bins:
                cuts = np.unique(cuts[np.searchsorted(values, np.quantile(x[:, f], np.arange(1, bins) / bins)).clip(0, len(cuts) - 1)])
            self.cuts[f, : len(cuts)] = cuts
            self.bin[:, f] = np.searchsorted(cuts, x[:, f])
        self.bins = int(self.bin.max(initial=0)) + 1


def _worth(pull: np.ndarray, mass: np.ndarray) -> np.ndarray:
    return np.divide(pull * pull, mass, out=np.zeros_like(pull), where=mass > 0)


def _searched(data: Inputs, rows: np.ndarray, node: np.ndarray, inputs: np.ndarray, sums: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Gain and threshold of the best cut per node and each of its ``inputs``, from counts per node, input and bin."""
    n, width = inputs.shape
    gain, threshold = np.zeros((n, width)), np.zeros((n, width))
    size = np.bincount(node, minlength=n)
    for low, high in ((0, SMALL), (SMALL, len(rows))):
        own = (size > low) & (size <= high)
        at, inside = np.flatnonzero(own), own[node]
        if not len(at):
            continue
        r, k, v = rows[inside], (np.cumsum(own) - 1)[node[inside]], sums[:, inside]
        step = max(1, CELLS // (width * min(data.bins, high)))
        for first in range(0, len(at), step):
            part = at[first : first + step]
            a, b = np.searchsorted(k, (first, first + len(part)))
            gain[part], threshold[part] = _best_cuts(data, r[a:b], k[a:b] - first, inputs[part], v[:, a:b], s, high < data.bins)
    return gain, threshold


def _best_cuts(data: Inputs, rows: np.ndarray, node: np.ndarray, inputs: np.ndarray, sums: np.ndarray, s: Settings, few: bool) -> tuple[np.ndarray, np.ndarray]:
    """The same for nodes searched at once; those with ``few`` rows count only the bins that they fill."""
    n, width = inputs.shape
    own = data.bin[rows] if width == data.bin.shape[1] else data.bin[rows[:, None], inputs[node]]  # all inputs are in their order
    cell, bins = ((node[:, None] * width + np.arange(width)) * data.bins + own).ravel(), data.bins
    if few:
        filled, cell = np.unique(cell, return_inverse=True)
        pair = filled // data.bins
        place = np.arange(len(filled)) - np.searchsorted(pair, np.arange(n * width))[pair]
        bins = int(place.max()) + 1
        cell = (pair * bins + place)[cell]
        bin_at = np.zeros(n * width * bins, np.int64)
        bin_at[pair * bins + place] = filled % data.bins
    weighed = [np.bincount(cell, np.repeat(v, width), n * width * bins) for v in sums[:2]]
    left = np.stack([*weighed, np.bincount(cell, minlength=n * width * bins)]).reshape(3, n, width, bins).cumsum(axis=3)
    right = left[..., -1:] - left
    found = _worth(left[0], left[1]) + _worth(right[0], right[1]) - _worth(left[0, ..., -1:], left[1, ..., -1:])
    found[(left[2] < s.min_leaf) | (right[2] < s.min_leaf)] = 0
    best = found.argmax(axis=2)[..., None]
    cut = np.take_along_axis(bin_at.reshape(n, width, bins), best, axis=2) if few else best
    return np.take_along_axis(found, best, axis=2)[..., 0], data.cuts[inputs, cut[..., 0]]


def _drawn(data: Inputs, rows: np.ndarray, node: np.ndarray, inputs: np.ndarray, sums: np.ndarray, s: Settings, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gain of one threshold per node and each of its ``inputs``, at a ``share`` of the way from the node's smallest to its largest value."""
    starts, x = np.searchsorted(node, np.arange(len(inputs))), data.x[rows[:, None], inputs[node]]
    low, high = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
    threshold = low + share * (high - low)
    below = x <= threshold[node]
    left = np.stack([np.add.reduceat(below * v[:, None], starts) for v in sums])
    right = np.stack([np.add.reduceat(v, starts) for v in sums])[..., None] - left
    gain = _worth(left[0], left[1]) + _worth(right[0], right[1]) - _worth(left[0] + right[0], left[1] + right[1])
    gain[(low == high) | (left[2] < s.min_leaf) | (right[2] < s.min_leaf)] = 0
    return gain, threshold


def _tried(data: Inputs, rows: np.ndarray, node: np.ndarray, total: np.ndarray, sums: np.ndarray, s: Settings, rng: np.random.Generator, tries: int) -> tuple[np.ndarray, np.ndarray]:
    """Gain and threshold per node and input, for the first ``tries`` inputs in a random order that can split the node.

    Inputs are searched ``tries`` at a time, and only in nodes that still lack some.
    """
    n, width = total.shape[1], data.x.shape[1]
    gain, cut = np.zeros((n, width)), np.zeros((n, width))
    share = rng.random((n, width)) if s.kind == "drawn" else None
    order = rng.random((n, width)).argsort(axis=1) if tries < width else np.tile(np.arange(width), (n, 1))
    lacks = np.where(total[2] >= s.min_split, tries, 0)
    for first in range(0, width, tries):
        short = lacks > 0
        at, inside = np.flatnonzero(short), short[node]
        if not len(at):
            break
        inputs = order[at, first : first + tries]
        own = rows[inside], (np.cumsum(short) - 1)[node[inside]], inputs, sums[:, inside], s
        found, threshold = _drawn(data, *own, share[at[:, None], inputs]) if s.kind == "drawn" else _searched(data, *own)
        found[found <= 1e-12 * (1 + np.abs(total[0, at]))[:, None]] = 0
        found[(found > 0).cumsum(axis=1) > lacks[at, None]] = 0
        gain[at[:, None], inputs], cut[at[:, None], inputs] = found, threshold
        lacks[at] -= (found > 0).sum(axis=1)
    return gain, cut


def grow(data: Inputs, pull: np.ndarray, mass: np.ndarray, s: Settings, rng: np.random.Generator, take: np.ndarray, tries: int) -> Tree:
    """One tree over the rows with ``take``; each node tries ``tries`` inputs that can split it, picked at random.

    A leaf's value is its sum of ``pull`` over its sum of ``mass``.
    """
    rows = np.flatnonzero(take)
    node, sums = np.zeros(len(rows), np.int64), np.stack([pull[rows], mass[rows], np.ones(len(rows))])
    parts, made, first = [], 1, 0
    for level in range(s.depth + 1):
        n = made - first
        order = np.argsort(node, kind="stable")
        rows, node, sums = rows[order], node[order], sums[:, order]
        total = np.stack([np.bincount(node, v, n) for v in sums])
        feature, threshold, child, gains = (np.zeros(n, kind) for kind in (np.int64, float, np.int64, float))
        parts.append((feature, threshold, child, np.divide(total[0], total[1], out=np.zeros(n), where=total[1] > 0), gains))
        if level == s.depth or not (total[2] >= s.min_split).any():
            break
        gain, cut = _tried(data, rows, node, total, sums, s, rng, tries)
        feature[:] = gain.argmax(axis=1)
        gains[:] = gain.max(axis=1)
        threshold[:] = cut[np.arange(n), feature]
        split = np.flatnonzero(gains > 0)
        if not len(split):
            break
        child[split] = made + 2 * np.arange(len(split))
        inside = gains[node] > 0
        rows, node, sums = rows[inside], node[inside], sums[:, inside]
        node = child[node] - made + (data.x[rows, feature[node]] > threshold[node])
        first, made = made, made + 2 * len(split)
    return Tree(*(np.concatenate(p) for p in zip(*parts, strict=True)))


def ensemble(data: Inputs, y: np.ndarray, weight: np.ndarray, s: Settings, part: int = 0, parts: int = 1) -> Iterator[Tree]:
    """The trees of one model, whose leaf values add up to its score; of a forest those of one part."""
    rng, width = np.random.default_rng([s.seed, part]), data.x.shape[1]
    if s.kind in ("forest", "drawn"):
        for _ in range(part, s.trees, parts):
            drawn = np.bincount(rng.integers(len(y), size=len(y)), minlength=len(y)) if s.kind == "forest" else np.ones(len(y))
            tree = grow(data, weight * drawn * y, weight * drawn, s, rng, drawn > 0, max(1, int(width**0.5)))
            yield replace(tree, value=tree.value / s.trees)
        return
    if s.kind == "stumps":
        yield from _stumps(data, y, s, rng)
        return
    mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    score = np.full(len(y), np.log(mean / (1 - mean)))
    yield Tree(*(np.zeros(1, int), np.zeros(1), np.zeros(1, int), score[:1].copy(), np.zeros(1)))
    for _ in range(s.trees):
        p = 1 / (1 + np.exp(-score))
        curve = np.maximum(p * (1 - p), 1e-12)
        take = rng.permutation(len(y)) < s.share * len(y)
        tree = grow(data, y - p, curve if s.kind == "curvature" else np.ones(len(y)), s, rng, take, width)
        at = tree.leaf(data.x)
        if s.kind == "gradient":  # the split looks at residuals alone, the step also at their curvature
            own = at[take]
            pull, mass = np.bincount(own, (y - p)[take], len(tree.value)), np.bincount(own, curve[take], len(tree.value))
            tree.value = np.divide(pull, mass, out=np.zeros(len(pull)), where=mass > 0)
        tree.value = s.rate * tree.value
        score += tree.value[at]
        yield tree


def _stumps(data: Inputs, y: np.ndarray, s: Settings, rng: np.random.Generator) -> Iterator[Tree]:
    """Trees of one split that vote for a class, each learnt with more weight on what the last ones got wrong."""
    weight, made = np.full(len(y), 1 / len(y)), []
    for _ in range(s.trees):
        tree = grow(data, weight * y, weight, s, rng, weight > 0, data.x.shape[1])
        says = (tree.value > 0.5).astype(int)
        wrong = says[tree.leaf(data.x)] != y
        error = weight[wrong].sum() / weight.sum()
        if error >= 0.5 and made:
            break
        say = s.rate * np.log((1 - error) / error) if 0 < error < 0.5 else 1.0
        made.append((say, replace(tree, value=2.0 * says - 1)))
        if not 0 < error < 0.5:
            break
        weight = weight * np.exp(say * wrong)
        weight /= weight.sum()
    total = sum(say for say, _ in made)
    yield from (replace(tree, value=tree.value * say / total, gain=tree.gain * say) for say, tree in made)


@dataclass
class TreeModel:
    """A fitted ensemble. The sum of its leaf values is a probability, or its log-odds where ``odds``."""

    name: str
    trees: list[Tree]
    odds: bool
    size: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = sum((t.value[t.leaf(x)] for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-score)) if self.odds else score.clip(0, 1)

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with ``probability`` and ``prediction`` from its column ``features``."""
        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.stack(features)) if len(features) else [], dtype=float)

        return df.withColumn("probability", probability("features")).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def importances(self) -> list[float]:
        """Share of each input in what all splits gained."""
        gains = sum((np.bincount(t.feature, t.gain, self.size) for t in self.trees), np.zeros(self.size))
        return (gains / gains.sum() if gains.sum() > 0 else gains).tolist()


@dataclass
class Sample:
    """Labelled rows brought together for learning, in the order of their hashes."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    fold: np.ndarray

    def without(self, fold: int) -> tuple["Sample", "Sample"]:
        """The rows outside and inside a fold."""
        return tuple(Sample(*(v[m] for v in (self.x, self.y, self.weight, self.fold))) for m in (self.fold != fold, self.fold == fold))

    def balanced(self) -> np.ndarray:
        """Weights that give both classes the same sum."""
        counts = np.bincount(self.y.astype(int), minlength=2)
        return (len(self.y) / (2 * np.maximum(counts, 1)))[self.y.astype(int)]


def sampled(train: DataFrame, limit: int = SAMPLE_ROWS) -> Sample:
    """At most ``limit`` rows of ``train``, the same in every run; ``weight`` and ``fold`` where it has them."""
    own = [F.col(c) if c in train.columns else F.lit(d).alias(c) for c, d in (("weight", 1.0), ("fold", -1))]
    rows = train.select("features", F.col("label").cast("double").alias("label"), *own)
    rows = rows.orderBy(F.xxhash64("features", "label"), "features", "label", "fold").limit(limit).toPandas()
    x = np.stack(rows.features) if len(rows) else np.zeros((0, 1))
    return Sample(x, rows.label.to_numpy(float), rows.weight.to_numpy(float), rows.fold.fillna(-1).to_numpy(int))


def fit_all(train: DataFrame, wanted: dict[str, Settings]) -> dict[str, TreeModel]:
    """Fit all wanted models on the sampled rows in one Spark job; only trees come back, whose size the sample bounds."""
    spark, sample = train.sparkSession, sampled(train)
    if not len(sample.y):
        raise ValueError("no labelled rows to learn from")
    shared, names = spark.sparkContext.broadcast(sample), list(wanted)
    parts = {n: min(FOREST_PARTS, s.trees) if s.kind in ("forest", "drawn") else 1 for n, s in wanted.items()}
    work = [(k, part) for k, n in enumerate(names) for part in range(parts[n])]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, data = shared.value, None
        for batch in batches:
            for k, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, s = data or Inputs(rows.x), wanted[names[k]]
                trees = ensemble(data, rows.y, rows.weight if s.balanced else np.ones(len(rows.y)), s, part, parts[names[k]])
                done = [(k, part + parts[names[k]] * i, t.feature, t.threshold, t.child, t.value, t.gain) for i, t in enumerate(trees)]
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names=["work", "tree", "feature", "threshold", "child", "value", "gain"])

    found = _dealt(spark, work, "work int, part int").mapInArrow(task, LEARNT).toPandas().sort_values(["work", "tree"])
    return {n: TreeModel(n, [Tree(*map(np.array, r)) for r in found[found.work == k][["feature", "threshold", "child", "value", "gain"]].itertuples(index=False)],
                         wanted[n].kind not in ("forest", "drawn"), sample.x.shape[1]) for k, n in enumerate(names)}


def _dealt(spark, work: list[tuple], schema: str) -> DataFrame:
    """One piece of work in each partition."""
    return spark.createDataFrame([(i, *w) for i, w in enumerate(work)], f"piece int, {schema}").repartitionById(len(work), F.col("piece")).drop("piece")


def fold_accuracies(train: DataFrame, wanted: dict[str, Settings | None], folds: int) -> dict[str, list[float]]:
    """Accuracy of each model on each fold after learning from the others, all in one Spark job.

    ``None`` stands for the logistic regression.
    """
    spark = train.sparkSession
    shared, names = spark.sparkContext.broadcast(sampled(train)), list(wanted)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rest, own = shared.value.without(fold)
                s, right = wanted[names[k]], 0.0
                if len(own.y) and len(rest.y):
                    if s is None:
                        p = logistic(rest.x, rest.y, rest.balanced(), own.x)
                    else:
                        trees = list(ensemble(Inputs(rest.x), rest.y, rest.balanced() if s.balanced else np.ones(len(rest.y)), s))
                        p = TreeModel(names[k], trees, s.kind not in ("forest", "drawn"), rest.x.shape[1]).probability(own.x)
                    right = float(((p > 0.5) == own.y).mean())
                yield pa.record_batch([pa.array([k]), pa.array([fold]), pa.array([right])], names=["work", "fold", "accuracy"])

    work = [(k, fold) for k in range(len(names)) for fold in range(folds)]
    found = {(r.work, r.fold): r.accuracy for r in _dealt(spark, work, "work int, fold int").mapInArrow(task, "work long, fold long, accuracy double").collect()}
    return {n: [found[k, fold] for fold in range(folds)] for k, n in enumerate(names)}


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, asked: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Probabilities of ``asked`` under the L2-penalised logistic regression of ``x`` and ``y``, found by Newton's steps."""
    x, asked = (np.column_stack([v, np.ones(len(v))]) for v in (x, asked))
    penalty, beta = np.diag([1.0] * (x.shape[1] - 1) + [1e-9]), np.zeros(x.shape[1])

    def loss(b: np.ndarray) -> float:
        return b @ penalty @ b / 2 + c * (weight * (np.logaddexp(0, x @ b) - y * (x @ b))).sum()

    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta).clip(-500, 500)))
        slope = penalty @ beta + c * x.T @ (weight * (p - y))
        step = np.linalg.solve(penalty + c * (x.T * (weight * p * (1 - p))) @ x, slope)
        size = 1.0
        while loss(beta - size * step) > loss(beta) and size > 1e-6:
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-(asked @ beta).clip(-500, 500)))

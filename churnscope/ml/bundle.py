"""Saving and loading a churn-model bundle.

A bundle is a folder holding the fitted model (Spark ML's own format, or the
trees of a tree ensemble, or one sub-folder per ensemble member),
and a one-row ``meta`` table: the model's name and kind, the ordered model
inputs, the scaler's medians and divisors, the importances and the fitted
outlier caps.  Everything is written through Spark, so the folder can live on
any file system the cluster reads.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (GBTClassificationModel, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.ml.models import SparkModel
from churnscope.ml.trees import Tree, TreeModel
from churnscope.session import latest_version, new_version

#: Written last in each version of a bundle.
COMPLETE = "meta/_SUCCESS"

SPARK_KINDS = {
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "GBTClassificationModel": GBTClassificationModel,
    "LogisticRegressionModel": LogisticRegressionModel,
}

TREE_SCHEMA = ("tree int, odds boolean, size int, feature array<int>, threshold array<double>, "
               "child array<int>, value array<double>, gain array<double>")
META_SCHEMA = ("name string, kind string, inputs array<string>, median array<double>, "
               "divisor array<double>, importances array<double>, "
               "cap_features array<string>, cap_low array<double>, cap_high array<double>, "
               "weights array<double>")


@dataclass
class Ensemble:
    """Weighted mean of member probabilities."""

    members: list
    weights: list[float]
    name: str = "soft_vote"

    def score(self, df: DataFrame) -> DataFrame:
        out = df
        for i, m in enumerate(self.members):
            out = m.score(out).withColumnRenamed("probability", f"_p{i}").drop("prediction")
        total = sum(self.weights)
        p = sum((F.col(f"_p{i}") * w for i, w in enumerate(self.weights)), F.lit(0.0)) / total
        return (out.withColumn("probability", p)
                .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
                .drop(*[f"_p{i}" for i in range(len(self.members))]))


@dataclass
class Bundle:
    name: str
    model: object
    inputs: list[str]
    median: list[float]
    divisor: list[float]
    importances: list[float] | None
    caps: dict[str, tuple[float, float]]


def _kind(model) -> str:
    if isinstance(model, Ensemble):
        return "ensemble"
    if isinstance(model, TreeModel):
        return "trees"
    return type(model.model).__name__


def _save_model(spark: SparkSession, model, path: str) -> None:
    if isinstance(model, Ensemble):
        for i, m in enumerate(model.members):
            _save_model(spark, m, os.path.join(path, f"member_{i}"))
            spark.createDataFrame([(_kind(m), m.name)], "kind string, name string") \
                .write.parquet(os.path.join(path, f"member_{i}_kind"))
    elif isinstance(model, TreeModel):
        rows = [(i, model.odds, model.size, *(v.tolist() for v in (t.feature, t.threshold, t.child, t.value, t.gain)))
                for i, t in enumerate(model.trees)]
        spark.createDataFrame(rows, TREE_SCHEMA).write.parquet(path)
    else:
        model.model.write().save(path)


def _load_model(spark: SparkSession, kind: str, path: str, name: str, weights=None):
    if kind == "ensemble":
        members = []
        for i in range(len(weights)):
            k = spark.read.parquet(os.path.join(path, f"member_{i}_kind")).first()
            members.append(_load_model(spark, k["kind"], os.path.join(path, f"member_{i}"),
                                       k["name"]))
        return Ensemble(members, list(weights), name)
    if kind == "trees":
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return TreeModel(name, [Tree(*map(np.array, r[3:])) for r in rows], rows[0]["odds"], rows[0]["size"])
    return SparkModel(name, SPARK_KINDS[kind].load(path))


def save(spark: SparkSession, path: str, model, name: str, median: list[float],
         divisor: list[float], inputs: list[str], importances: list[float] | None,
         caps: dict[str, tuple[float, float]]) -> None:
    """Save the bundle as the newest version at ``path``."""
    path = new_version(path)
    _save_model(spark, model, os.path.join(path, "model"))
    feats = sorted(caps)
    weights = model.weights if isinstance(model, Ensemble) else None
    meta = [(name, _kind(model), list(inputs), [float(v) for v in median],
             [float(v) for v in divisor],
             None if importances is None else [float(v) for v in importances],
             feats, [caps[f][0] for f in feats], [caps[f][1] for f in feats], weights)]
    spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.parquet(os.path.join(path, "meta"))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete bundle is at ``path`` (its meta table, written last, was committed)."""
    return latest_version(spark, path, COMPLETE) is not None


def load(spark: SparkSession, path: str) -> Bundle:
    """The newest complete bundle at ``path``."""
    path = latest_version(spark, path, COMPLETE)
    m = spark.read.parquet(os.path.join(path, "meta")).first()
    model = _load_model(spark, m["kind"], os.path.join(path, "model"), m["name"], m["weights"])
    caps = {f: (lo, hi) for f, lo, hi in zip(m["cap_features"], m["cap_low"], m["cap_high"])}
    return Bundle(m["name"], model, list(m["inputs"]), list(m["median"]), list(m["divisor"]),
                  None if m["importances"] is None else list(m["importances"]), caps)

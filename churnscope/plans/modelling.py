"""Weekly training and daily scoring of the churn model.

Each ``fit_*`` job fits one classifier on the prepared training rows and
scores the held-out customers.  ``cross_validate`` refits every classifier on
five stratified folds, all in one Spark job; ``compare_models`` ranks them; ``grid_search`` tunes
the forest when the best model misses the accuracy target; ``soft_vote``
blends the top three; ``select_final_model`` picks the model to ship;
``train_churn_model`` runs all of it and saves the bundle; and
``score_customers`` scores every customer with a saved bundle, training a
fallback forest first when there is none.

Fitted models and their held-out predictions are kept per training set, so
the leaderboard, the ensemble and the final pick reuse them.  Held-out
predictions are written once under the run folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.ml import bundle as bundles
from churnscope.ml import metrics, models, prep, trees
from churnscope.operators import scoring
from churnscope.plans.training_data import TrainingData, training_data
from churnscope.plans.warehouse import Warehouse, warehouse
from churnscope.session import materialise, new_run_dir, publish, published_dir

ACCURACY_TARGET = 0.85
FOLDS = 5
# Forest grid: trees x maximum depth x minimum rows to split, in search order.
GRID = [(t, d, s) for t in (300, 400) for d in (15, 20) for s in (3, 5)]
PREDICTION_COLUMNS = ["unified_customer_id", "churn_label", "probability", "prediction"]


def rebalance(rows: DataFrame) -> DataFrame:
    """Balanced class weights recomputed on ``rows``: n / (2 x class rows)."""
    w = prep.class_weights(rows).select("churn_label", F.col("weight").alias("_bw"))
    return (rows.drop("weight").join(F.broadcast(w), "churn_label")
            .withColumnRenamed("_bw", "weight"))


def accuracy(scored: DataFrame) -> float:
    r = scored.agg(F.avg((F.col("prediction") == F.col("churn_label")).cast("double"))).first()
    return float(r[0]) if r[0] is not None else 0.0


class Training:
    """Everything one weekly training run fits, for one training set."""

    def __init__(self, td: TrainingData):
        self.td = td
        self.wh: Warehouse = td.wh
        self.spark = td.wh.spark
        self._fitted: dict[str, object] = {}
        self._held_out: dict[str, DataFrame] = {}

    # -- single models -------------------------------------------------------
    def fitted(self, name: str):
        if name not in self._fitted:
            self._fitted[name] = models.fit(name, self.td.train)
        return self._fitted[name]

    def held_out(self, name: str) -> DataFrame:
        """The model's test-customer predictions, written once."""
        if name not in self._held_out:
            scored = self.fitted(name).score(self.td.test).select(*PREDICTION_COLUMNS)
            self._held_out[name] = materialise(
                scored, os.path.join(self.wh.run_dir, f"held_out_{name}"))
        return self._held_out[name]

    # -- cross-validation ---------------------------------------------------
    @cached_property
    def cv(self) -> dict[str, list[float]]:
        return trees.fold_accuracies(self.td.train, models.MODELS, FOLDS)

    def fit_all(self) -> None:
        """Fit the six classifiers, the trees of all in one job, and write their held-out predictions."""
        train = self.td.train  # built and written once, before the threads
        todo = {n: s for n, s in models.MODELS.items() if s and n not in self._fitted}
        with ThreadPoolExecutor(len(models.MODELS)) as pool:
            logistic = pool.submit(self.fitted, "fit_logistic")
            self._fitted |= trees.fit_all(train, todo) if todo else {}
            logistic.result()
            list(pool.map(self.held_out, models.MODELS))

    def cross_validate(self) -> DataFrame:
        rows = [(name, accs) for name, accs in self.cv.items()]
        df = self.spark.createDataFrame(rows, "model_name string, fold_accuracies array<double>")
        n = F.size("fold_accuracies").cast("double")
        mean = F.aggregate("fold_accuracies", F.lit(0.0), lambda a, x: a + x) / n
        return df.withColumn("cv_mean", mean).withColumn(
            "cv_std", F.sqrt(F.aggregate("fold_accuracies", F.lit(0.0),
                                         lambda a, x: a + (x - F.col("cv_mean")) ** 2) / n))

    # -- leaderboard ----------------------------------------------------------
    @cached_property
    def leaderboard(self) -> DataFrame:
        """Held-out metrics of the six classifiers, which need no cross-validation."""
        self.fit_all()
        parts = [metrics.binary_metrics(self.held_out(n)).withColumn("model_name", F.lit(n))
                 for n in models.MODELS]
        return materialise(reduce(DataFrame.unionByName, parts),
                           os.path.join(self.wh.run_dir, "leaderboard"))

    @cached_property
    def compare_models(self) -> DataFrame:
        cv = self.cross_validate().select("model_name", "cv_mean", "cv_std")
        ranked = self.leaderboard.join(F.broadcast(cv), "model_name", "left")
        # Six rows: a plain window is fine here.
        w = Window.orderBy(F.desc("accuracy"), "model_name")
        out = ranked.select("model_name", "accuracy", "precision", "recall", "f1", "roc_auc",
                            "cv_mean", "cv_std",
                            F.row_number().over(w).cast("int").alias("rank"))
        return materialise(out, os.path.join(self.wh.run_dir, "compare_models"))

    @cached_property
    def ranking(self) -> list[tuple[str, float]]:
        return [(r["model_name"], r["accuracy"])
                for r in self.leaderboard.orderBy(F.desc("accuracy"), "model_name").collect()]

    # -- tuning ---------------------------------------------------------------
    @cached_property
    def grid_ran(self) -> bool:
        return self.ranking[0][1] < ACCURACY_TARGET

    @cached_property
    def grid_scores(self) -> list[tuple[int, int, int, float]]:
        if not self.grid_ran:
            return []
        points = {str(p): replace(models.MODELS["fit_random_forest"], trees=p[0], depth=p[1], min_split=p[2]) for p in GRID}
        found = trees.fold_accuracies(self.td.train, points, FOLDS)
        return [(*p, sum(found[str(p)]) / FOLDS) for p in GRID]

    def grid_search(self) -> DataFrame:
        scores = self.grid_scores
        best = max(range(len(scores)), key=lambda i: (scores[i][3], -i)) if scores else -1
        rows = [(t, d, s, m, i == best) for i, (t, d, s, m) in enumerate(scores)]
        return self.spark.createDataFrame(
            rows, "n_trees int, max_depth int, min_split int, cv_mean double, is_best boolean")

    @cached_property
    def tuned_forest(self):
        """The best grid point refitted on all training rows (None if no search)."""
        scores = self.grid_scores
        if not scores:
            return None
        i = max(range(len(scores)), key=lambda k: (scores[k][3], -k))
        t, d, s, _ = scores[i]
        m = models.fit("fit_random_forest", self.td.train, trees=t, depth=d, min_split=s)
        m.name = "tuned_random_forest"
        return m

    # -- ensemble and final pick ------------------------------------------------
    @cached_property
    def members(self) -> list[str]:
        return [n for n, _ in self.ranking[:3]]

    @cached_property
    def soft_vote(self) -> DataFrame:
        first, second, third = (self.held_out(n) for n in self.members)
        j = (first.select("unified_customer_id", "churn_label", F.col("probability").alias("p_first"))
             .join(second.select("unified_customer_id", F.col("probability").alias("p_second")),
                   "unified_customer_id")
             .join(third.select("unified_customer_id", F.col("probability").alias("p_third")),
                   "unified_customer_id"))
        p = (F.col("p_first") * 3 + F.col("p_second") * 2 + F.col("p_third")) / 6
        out = j.withColumn("probability", p).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int"))
        return materialise(out, os.path.join(self.wh.run_dir, "held_out_soft_vote"))

    def roc_curves(self) -> DataFrame:
        """ROC curves of the six classifiers and the ensemble on the held-out customers."""
        self.fit_all()
        held = {n: self.held_out(n) for n in models.MODELS} | {"soft_vote": self.soft_vote}
        return metrics.roc_curves(reduce(DataFrame.unionByName, [
            df.select(F.lit(n).alias("model_name"), "churn_label", "probability") for n, df in held.items()]), "model_name")

    @cached_property
    def ensemble_accuracy(self) -> float:
        return accuracy(self.soft_vote)

    @cached_property
    def final_model(self) -> str:
        if self.ensemble_accuracy >= self.ranking[0][1]:
            return "soft_vote"
        if self.grid_ran:
            return "tuned_random_forest"
        return self.ranking[0][0]

    def select_final_model(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(self.final_model, self.ensemble_accuracy, self.ranking[0][1], self.grid_ran)],
            "final_model string, ensemble_accuracy double, best_single_accuracy double, "
            "grid_search_ran boolean")

    def final_importances(self) -> list[float]:
        if self.final_model == "soft_vote":
            have = [imp for imp in (self.fitted(n).importances() for n in self.members)
                    if imp is not None]
            if not have:
                return self.fitted("fit_random_forest").importances()
            return [sum(v) / len(have) for v in zip(*have)]
        if self.final_model == "tuned_random_forest":
            return self.tuned_forest.importances()
        imp = self.fitted(self.final_model).importances()
        return imp if imp is not None else self.fitted("fit_random_forest").importances()

    def feature_importance(self, top: int = 20) -> DataFrame:
        imp = self.final_importances()
        rows = sorted(zip(prep.MODEL_INPUTS, imp), key=lambda r: (-r[1], r[0]))[:top]
        return self.spark.createDataFrame(
            [(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
            "rank int, feature string, importance double")

    # -- the weekly run ----------------------------------------------------------
    def candidates(self) -> DataFrame:
        board = self.compare_models.drop("rank")
        extra = [metrics.binary_metrics(self.soft_vote).withColumn("model_name", F.lit("soft_vote"))
                 .withColumn("cv_mean", F.lit(None).cast("double"))
                 .withColumn("cv_std", F.lit(None).cast("double"))]
        if self.tuned_forest is not None:
            scored = self.tuned_forest.score(self.td.test)
            best_cv = max(s[3] for s in self.grid_scores)
            extra.append(metrics.binary_metrics(scored)
                         .withColumn("model_name", F.lit("tuned_random_forest"))
                         .withColumn("cv_mean", F.lit(best_cv))
                         .withColumn("cv_std", F.lit(None).cast("double")))
        out = board
        for e in extra:
            out = out.unionByName(e.drop("rows"), allowMissingColumns=False)
        return out.select("model_name", "accuracy", "precision", "recall", "f1", "roc_auc",
                          "cv_mean", "cv_std",
                          (F.col("model_name") == F.lit(self.final_model)).alias("is_final"))

    def final_scorer(self):
        if self.final_model == "soft_vote":
            return bundles.Ensemble([self.fitted(n) for n in self.members], [3.0, 2.0, 1.0])
        if self.final_model == "tuned_random_forest":
            return self.tuned_forest
        return self.fitted(self.final_model)

    def save(self, path: str) -> None:
        med, div = self.td.scaler_arrays
        bundles.save(self.spark, path, self.final_scorer(), self.final_model, med, div,
                     prep.MODEL_INPUTS, self.final_importances(), self.td.caps_map)


def training(spark: SparkSession, source_dir: str) -> Training:
    """The one training run of the session's warehouse."""
    wh = warehouse(spark, source_dir)
    return wh.kept.setdefault("training", Training(training_data(wh)))


def model_dir(spark: SparkSession, source_dir: str) -> str:
    """Where weekly training leaves the model and daily scoring looks for it."""
    return os.path.join(published_dir(spark, source_dir), "model_bundle")


def _fit_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return training(spark, source_dir).held_out(name)
    job.__name__ = name
    job.__doc__ = f"Held-out predictions of {name.removeprefix('fit_').replace('_', ' ')}."
    return job


fit_random_forest = _fit_job("fit_random_forest")
fit_hist_boosting = _fit_job("fit_hist_boosting")
fit_gradient_boosting = _fit_job("fit_gradient_boosting")
fit_extra_trees = _fit_job("fit_extra_trees")
fit_adaboost = _fit_job("fit_adaboost")
fit_logistic = _fit_job("fit_logistic")


def cross_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).cross_validate()


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).compare_models


def grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).grid_search()


def soft_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).soft_vote


def select_final_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).select_final_model()


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).feature_importance()


def model_roc_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return training(spark, source_dir).roc_curves()


def train_churn_model(spark: SparkSession, source_dir: str,
                      bundle_dir: str | None = None) -> DataFrame:
    """Run the weekly training, save the bundle, return the candidate table.

    The importances of the final model are published as a table in the folder
    ``<bundle_dir>-importances`` and as the view ``feature_importance``.
    """
    t = training(spark, source_dir)
    bundle_dir = bundle_dir or model_dir(spark, source_dir)
    t.save(bundle_dir)
    publish(t.feature_importance(), f"{bundle_dir}-importances").createOrReplaceTempView(
        "feature_importance")
    return t.candidates()


# -- daily scoring -----------------------------------------------------------------
def train_fallback_bundle(wh: Warehouse, path: str, seed: int = 42) -> None:
    """A balanced forest on all customers with the fallback label, saved at ``path``."""
    labelled = prep.interaction_features(
        TrainingData(wh, seed, variant="fallback").labelled)
    caps = prep._caps_map(prep.cap_outliers(labelled))
    capped = prep.apply_caps(labelled, caps)
    matrix = capped.select("unified_customer_id", "churn_label",
                           prep.feature_array(capped).alias("features"))
    matrix = materialise(matrix, new_run_dir(wh.spark, "fallback-matrix"))
    med, div = prep.scaler_arrays(prep.fit_scaler(matrix, prep.MODEL_INPUTS),
                                  len(prep.MODEL_INPUTS))
    rows = prep.to_vector(prep.apply_scaler(matrix, med, div)).withColumn(
        "label", F.col("churn_label").cast("double"))
    rows = rebalance(rows)
    forest = models.fit("fit_random_forest", rows, seed=seed)
    bundles.save(wh.spark, path, forest, "fallback_random_forest", med, div,
                 prep.MODEL_INPUTS, forest.importances(), caps)


def model_rows(inputs: DataFrame, b: bundles.Bundle, *keep: str) -> DataFrame:
    """Customers as a saved model reads them: capped, scaled inputs, and the columns to ``keep``."""
    capped = prep.apply_caps(inputs, b.caps)
    rows = capped.select("unified_customer_id", *keep, prep.feature_array(capped, b.inputs).alias("features"))
    return prep.to_vector(prep.apply_scaler(rows, b.median, b.divisor))


def score_with_bundle(wh: Warehouse, path: str, model_source: str) -> DataFrame:
    b = bundles.load(wh.spark, path)
    scored = b.model.score(model_rows(
        prep.interaction_features(wh.customer_features), b,
        "erp_customer_id", "email", "churn_risk_score", "engagement_health_score"))
    p = F.col("probability")
    return scored.select(
        "unified_customer_id", "erp_customer_id", "email",
        (p > 0.5).cast("int").alias("churn_prediction"), p.alias("churn_probability"),
        F.col("churn_risk_score").cast("int").alias("rule_based_risk_score"),
        F.col("engagement_health_score").cast("int").alias("engagement_health_score"),
        scoring.ml_risk_tier(p).alias("ml_risk_tier"), F.lit(b.name).alias("model_name"),
        F.lit(model_source).alias("model_source"),
        F.lit(wh.cfg.run_ts).cast(T.TimestampType()).alias("scored_at"))


def score_all(wh: Warehouse, bundle_dir: str, predictions_dir: str) -> DataFrame:
    """Load the bundle (or train and save the fallback), score everyone, replace
    the predictions table and publish the ML worklist as a temporary view."""
    source = "loaded"
    if not bundles.exists(wh.spark, bundle_dir):
        train_fallback_bundle(wh, bundle_dir)
        source = "trained"
    preds = publish(score_with_bundle(wh, bundle_dir, source), predictions_dir)
    scoring.high_risk_ml_customers(preds, wh.customer_360).createOrReplaceTempView(
        "high_risk_ml_customers")
    return preds


def score_customers(spark: SparkSession, source_dir: str,
                    bundle_dir: str | None = None) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return score_all(wh, bundle_dir or model_dir(spark, source_dir),
                     os.path.join(published_dir(spark, source_dir), "predictions"))

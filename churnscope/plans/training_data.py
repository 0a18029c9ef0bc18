"""The labelled, prepared training set for one warehouse.

Steps: proxy label (seed 42) on the feature table, interaction features,
outlier caps fitted on all rows and applied, the 35-input vector, the
stratified 80/20 split, and the robust scaler fitted on training rows.  The
prepared train and test sets are materialised once: every model fit, the
cross-validation folds and the grid search read them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.ml import label as lab
from churnscope.ml import prep
from churnscope.plans.warehouse import Warehouse


class TrainingData:
    def __init__(self, wh: Warehouse, seed: int = 42, variant: str = "train"):
        self.wh = wh
        self.seed = seed
        self.variant = variant

    @cached_property
    def labelled(self) -> DataFrame:
        """customer_features with base/final probability and churn_label."""
        return lab.churn_label(self.wh.customer_features, self.seed, self.variant)

    @cached_property
    def with_interactions(self) -> DataFrame:
        return prep.interaction_features(self.labelled)

    @cached_property
    def caps(self) -> DataFrame:
        return self.wh._keep(prep.cap_outliers(self.with_interactions), "training_caps")

    @cached_property
    def caps_map(self) -> dict:
        return prep._caps_map(self.caps)

    @cached_property
    def split(self) -> DataFrame:
        return prep.stratified_split(self.labelled, seed=self.seed)

    @cached_property
    def capped_matrix(self) -> DataFrame:
        """Capped 35-input arrays with label and split, materialised."""
        capped = prep.apply_caps(self.with_interactions, self.caps_map)
        m = capped.select("unified_customer_id", prep.feature_array(capped).alias("features"))
        s = self.split.select("unified_customer_id", "churn_label", "split")
        return self.wh._keep(m.join(s, "unified_customer_id"), "training_matrix")

    @cached_property
    def scaler(self) -> DataFrame:
        train = self.capped_matrix.where(F.col("split") == "train")
        return self.wh._keep(prep.fit_scaler(train, prep.MODEL_INPUTS), "training_scaler")

    @cached_property
    def scaler_arrays(self) -> tuple[list[float], list[float]]:
        return prep.scaler_arrays(self.scaler, len(prep.MODEL_INPUTS))

    @cached_property
    def scaled(self) -> DataFrame:
        """Scaled inputs as an ML vector, with label, split, weight and fold."""
        med, div = self.scaler_arrays
        s = prep.apply_scaler(self.capped_matrix, med, div)
        weights = prep.class_weights(self.capped_matrix.where(F.col("split") == "train"))
        s = s.join(F.broadcast(weights.select("churn_label", "weight")), "churn_label", "left")
        folds = prep.assign_folds(self.capped_matrix.where(F.col("split") == "train")
                                  .select("unified_customer_id", "churn_label"), seed=self.seed)
        s = s.join(folds.select("unified_customer_id", "fold"), "unified_customer_id", "left")
        s = prep.to_vector(s, "features", "vec").withColumn(
            "label", F.col("churn_label").cast("double"))
        return self.wh._keep(s, "training_scaled")

    @property
    def train(self) -> DataFrame:
        return self.scaled.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.scaled.where(F.col("split") == "test")


def training_data(wh: Warehouse, seed: int = 42) -> TrainingData:
    """The warehouse's training set, built once."""
    return wh.kept.setdefault(f"training data, seed {seed}", TrainingData(wh, seed))

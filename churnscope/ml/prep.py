"""Model-input preparation: derived features, outlier caps, the input vector,
the stratified split, robust scaling and class weights.

Fitted statistics (caps, medians, IQRs, class weights) are small tables; they
are joined back with an explicit broadcast because their size is bounded by
the number of model inputs, never by the number of customers.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.ordering import ordered_rank
from churnscope.functions.quantiles import quantile_columns, stack_values


def _c(n: str) -> Column:
    return F.col(n)


def interaction_columns() -> dict[str, Column]:
    """The twelve derived columns; null inputs give null arithmetic, false tests."""
    open_f, high_f = _c("has_open_complaint"), _c("has_high_priority_complaint")
    d = _c("days_since_last_transaction")
    months_plus_one = _c("tenure_days") / 30.0 + 1
    return {
        "inactivity_complaint_risk": (_c("inactivity_risk_score") * open_f).cast("int"),
        "tenure_engagement_ratio": (_c("tenure_days") / (_c("engagement_health_score") + 1.0))
        .cast("double"),
        "digital_transaction_ratio": (_c("total_digital_sessions")
                                      / (_c("total_transactions") + 1.0)).cast("double"),
        "recent_activity_score": (_c("transactions_last_30d") * 2 + _c("sessions_last_30d"))
        .cast("bigint"),
        "avg_sessions_per_month": (_c("total_digital_sessions") / months_plus_one).cast("double"),
        "avg_transactions_per_month": (_c("total_transactions") / months_plus_one)
        .cast("double"),
        "combined_risk": (_c("tenure_risk_score") + _c("inactivity_risk_score")
                          + open_f * 30 + high_f * 20).cast("int"),
        "engagement_decline": F.when((_c("total_digital_sessions") > 5)
                                     & (_c("sessions_last_30d") == 0), 1).otherwise(0),
        "transaction_decline": F.when((_c("total_transactions") > 3)
                                      & (_c("transactions_last_30d") == 0), 1).otherwise(0),
        "high_inactivity": F.when(d > 60, 1).otherwise(0),
        "complaint_severity": (_c("total_support_cases") + open_f * 5 + high_f * 10)
        .cast("bigint"),
        "overall_risk_flag": F.when((_c("churn_risk_score") > 60)
                                    | (_c("engagement_health_score") < 40) | (d > 60), 1)
        .otherwise(0),
    }


INTERACTION_COLUMNS = [
    "inactivity_complaint_risk", "tenure_engagement_ratio", "digital_transaction_ratio",
    "recent_activity_score", "avg_sessions_per_month", "avg_transactions_per_month",
    "combined_risk", "engagement_decline", "transaction_decline", "high_inactivity",
    "complaint_severity", "overall_risk_flag",
]

# Model inputs, in vector order.
BASE_INPUTS = [
    "gender_encoded", "customer_type_encoded", "region_encoded", "tenure_days",
    "tenure_risk_score", "total_transactions", "transaction_frequency",
    "transactions_last_30d", "days_since_last_transaction", "inactivity_risk_score",
    "total_support_cases", "complaint_rate", "has_open_complaint",
    "has_high_priority_complaint", "avg_resolution_days", "total_digital_sessions",
    "app_usage_frequency", "is_digitally_active", "sessions_last_30d",
    "days_since_last_engagement", "has_rm_attention", "engagement_health_score",
    "churn_risk_score",
]
MODEL_INPUTS = BASE_INPUTS + INTERACTION_COLUMNS

# Skewed inputs whose outliers are capped before scaling.
CAPPED = ["tenure_days", "total_transactions", "days_since_last_transaction",
          "total_support_cases", "total_digital_sessions", "avg_resolution_days",
          "tenure_engagement_ratio", "digital_transaction_ratio"]


def interaction_features(features: DataFrame) -> DataFrame:
    """``features`` with the twelve interaction columns added."""
    cols = {k: v.cast("int") if k in ("engagement_decline", "transaction_decline",
                                       "high_inactivity", "overall_risk_flag") else v
            for k, v in interaction_columns().items()}
    return features.withColumns(cols)


def fit_caps(df: DataFrame, cols: list[str] = CAPPED, factor: float = 1.5) -> DataFrame:
    """Per feature: p25, p75 (exact, interpolated) and the IQR fences."""
    q = quantile_columns(stack_values(df, cols), ["feature"], {"p25": 0.25, "p75": 0.75})
    iqr = F.col("p75") - F.col("p25")
    return q.select("feature", "p25", "p75",
                    (F.col("p25") - factor * iqr).alias("lower_cap"),
                    (F.col("p75") + factor * iqr).alias("upper_cap"))


def _caps_map(caps: DataFrame) -> dict[str, tuple[float, float]]:
    # At most one row per model input: a bounded, tiny collect.
    return {r["feature"]: (r["lower_cap"], r["upper_cap"])
            for r in caps.select("feature", "lower_cap", "upper_cap").collect()}


def apply_caps(df: DataFrame, caps: DataFrame | dict) -> DataFrame:
    """Clip each capped column to its fences; nulls stay null."""
    m = caps if isinstance(caps, dict) else _caps_map(caps)
    out = {}
    for c, (lo, hi) in m.items():
        if c in df.columns and lo is not None:
            x = F.col(c)
            out[c] = F.when(x.isNull(), x).otherwise(
                F.least(F.greatest(x.cast("double"), F.lit(lo)), F.lit(hi)))
    return df.withColumns(out)


def cap_outliers(df: DataFrame, cols: list[str] = CAPPED, factor: float = 1.5) -> DataFrame:
    """The fitted caps with how many values each clips, one row per feature."""
    caps = fit_caps(df, cols, factor)
    long = stack_values(df, cols)
    counts = long.join(F.broadcast(caps.select("feature", "lower_cap", "upper_cap")),
                       "feature").groupBy("feature").agg(
        F.count_if(F.col("value") < F.col("lower_cap")).alias("clipped_low"),
        F.count_if(F.col("value") > F.col("upper_cap")).alias("clipped_high"))
    return caps.join(counts, "feature", "left").select(
        "feature", "p25", "p75", "lower_cap", "upper_cap",
        F.coalesce("clipped_low", F.lit(0)).cast("bigint").alias("clipped_low"),
        F.coalesce("clipped_high", F.lit(0)).cast("bigint").alias("clipped_high"))


def clean(c: Column) -> Column:
    """Null, NaN and +-infinity become 0."""
    x = c.cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


def feature_array(df: DataFrame, inputs: list[str] = MODEL_INPUTS) -> Column:
    present = [c for c in inputs if c in df.columns]
    return F.array(*[clean(F.col(c)) for c in present])


def feature_matrix(df: DataFrame, inputs: list[str] = MODEL_INPUTS,
                   key: str = "unified_customer_id") -> DataFrame:
    """One row per customer with ``features``: the model inputs that exist, in order."""
    return df.select(key, feature_array(df, inputs).alias("features"))


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = "churn_label", key: str = "unified_customer_id") -> DataFrame:
    """Adds ``split``: within each class the first ceil(share x n) rows by
    MD5('seed:split:key') are 'test', the rest 'train'.

    Only hashes are ranked. The last one of each class that still tests is sent
    to all rows, which stay where they are.
    """
    place = F.struct(F.md5(F.concat(F.lit(f"{seed}:split:"), F.col(key))).alias("h"), F.col(key).alias("k"))
    ranked = ordered_rank(labelled.select(label, place.alias("_last")), [label], ["_last"], name="_rank")
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.ceil(F.col("_n") * F.lit(str(test_share)).cast("decimal(10,6)"))
    last = ranked.join(F.broadcast(sizes), label).where(F.col("_rank") == cut).select(label, "_last")
    return (labelled.join(F.broadcast(last), label)
            .withColumn("split", F.when(place <= F.col("_last"), "test").otherwise("train")).drop("_last"))


def assign_folds(train: DataFrame, k: int = 5, seed: int = 42, label: str = "churn_label",
                 key: str = "unified_customer_id") -> DataFrame:
    """Adds ``fold`` 0..k-1: within each class, rows ranked by MD5('seed:fold:key')
    go to the folds in turn."""
    h = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col(key)))
    ranked = ordered_rank(train.withColumn("_h", h), [label], ["_h", key], name="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def fit_scaler(train: DataFrame, inputs: list[str]) -> DataFrame:
    """Per input position: median, IQR and divisor (the IQR, or 1 when it is 0)."""
    pos = F.posexplode("features")
    long = (train.select(pos.alias("position", "value"))
            .withColumn("feature", F.col("position").cast("string")))
    q = quantile_columns(long, ["feature"], {"median": 0.5, "p25": 0.25, "p75": 0.75})
    names = F.array(*[F.lit(n) for n in inputs])
    iqr = F.col("p75") - F.col("p25")
    return q.select(
        F.col("feature").cast("int").alias("position"),
        F.element_at(names, F.col("feature").cast("int") + 1).alias("feature"),
        "median", iqr.alias("iqr"),
        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("divisor"))


def scaler_arrays(scaler: DataFrame, size: int) -> tuple[list[float], list[float]]:
    # One row per model input: bounded and tiny.
    rows = {r["position"]: (r["median"], r["divisor"]) for r in scaler.collect()}
    med = [rows.get(i, (0.0, 1.0))[0] for i in range(size)]
    div = [rows.get(i, (0.0, 1.0))[1] for i in range(size)]
    return med, div


def apply_scaler(df: DataFrame, median: list[float], divisor: list[float],
                 col: str = "features") -> DataFrame:
    """(x - median) / divisor element-wise on the ``features`` array."""
    m = F.array(*[F.lit(float(v)) for v in median])
    d = F.array(*[F.lit(float(v)) for v in divisor])
    scaled = F.transform(F.col(col), lambda x, i: (x - F.element_at(m, i + 1))
                         / F.element_at(d, i + 1))
    return df.withColumn(col, scaled)


def class_weights(train: DataFrame, label: str = "churn_label") -> DataFrame:
    """Balanced weight per class: all rows / (2 x class rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # one row per class
    return counts.select(F.col(label).cast("int").alias(label), "rows",
                         (total / (F.col("rows") * 2.0)).alias("weight"))


def to_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))

"""Model monitoring over a predictions table: score distribution, agreement
between the rule tier and the model tier, threshold alerts, and a history of
daily snapshots.

Each statistic set is one aggregate (plus the distributed exact quantiles),
not one Spark job per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import attach_row, first_match
from churnscope.functions.quantiles import exact_quantiles, quantile_columns, stack_values
from churnscope.operators.scoring import tier_order
from churnscope.operators.segments import rule_tier

TIERS3 = ["High", "Medium", "Low"]


def simplified_ml_tier(tier: Column) -> Column:
    return first_match([(tier.isin("Critical", "High"), "High"), (tier == "Medium", "Medium")],
                       "Low")


def with_tiers(preds: DataFrame) -> DataFrame:
    return preds.withColumns({
        "rule_risk_tier": rule_tier(F.col("rule_based_risk_score")),
        "ml_simplified_tier": simplified_ml_tier(F.col("ml_risk_tier"))})


def probability_stats(preds: DataFrame, col: str = "churn_probability") -> DataFrame:
    """Count, mean, sample deviation, range and exact percentiles 25..95."""
    p = preds.where(F.col(col).isNotNull() & ~F.isnan(col))
    basic = p.agg(F.count(F.lit(1)).alias("count"), F.avg(col).alias("mean"),
                  F.stddev_samp(col).alias("std"), F.min(col).cast("double").alias("min"),
                  F.max(col).cast("double").alias("max"))
    q = quantile_columns(stack_values(p, [col]), ["feature"],
                         {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95})
    return attach_row(basic, q.drop("feature")).select(
        "count", "mean", "std", "min", "max", "p25", "p50", "p75", "p90", "p95")


def tier_stats(preds: DataFrame) -> DataFrame:
    p = F.col("churn_probability")
    return (preds.groupBy("ml_risk_tier").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.avg(p), 4).alias("avg_prob"), F.round(F.min(p), 4).alias("min_prob"),
        F.round(F.max(p), 4).alias("max_prob"),
        F.round(F.avg("rule_based_risk_score"), 1).alias("avg_rule_score"),
        F.round(F.avg("engagement_health_score"), 1).alias("avg_engagement"))
        .withColumn("sort_order", tier_order(F.col("ml_risk_tier"), 4))
        .orderBy("sort_order"))


def agreement_matrix(preds: DataFrame) -> DataFrame:
    return (with_tiers(preds).groupBy("rule_risk_tier", "ml_simplified_tier")
            .agg(F.count(F.lit(1)).alias("count")))


def agreement_pivot(preds: DataFrame) -> DataFrame:
    """Three rows (High, Medium, Low rule tiers) x three zero-filled ML columns."""
    m = agreement_matrix(preds)
    wide = m.groupBy("rule_risk_tier").pivot("ml_simplified_tier", TIERS3).agg(F.sum("count"))
    spark = preds.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS3)],
                                  "rule_risk_tier string, _o int")
    return (tiers.join(wide, "rule_risk_tier", "left").orderBy("_o").select(
        "rule_risk_tier",
        *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(f"ml_{t.lower()}")
          for t in TIERS3]))


def agreement_rate(preds: DataFrame) -> DataFrame:
    t = with_tiers(preds)
    same = F.col("rule_risk_tier") == F.col("ml_simplified_tier")
    n = F.count(F.lit(1))
    return t.agg(n.alias("total"), F.count_if(same).alias("agreement_count"),
                 F.try_divide(F.count_if(same).cast("double"), F.when(n > 0, n))
                 .alias("agreement_rate"),
                 (n - F.count_if(same)).alias("disagreement_count"))


def disagreements(preds: DataFrame, n: int = 10) -> DataFrame:
    t = with_tiers(preds).where(F.col("rule_risk_tier") != F.col("ml_simplified_tier"))
    return (t.orderBy("unified_customer_id").limit(n)
            .select("unified_customer_id", "churn_probability", "rule_based_risk_score",
                    "ml_risk_tier", "rule_risk_tier", "engagement_health_score"))


MONITORED = ["tenure_days", "total_transactions", "days_since_last_transaction",
             "total_support_cases", "total_digital_sessions", "churn_risk_score",
             "engagement_health_score"]


def feature_stats(features: DataFrame, cols: list[str] = MONITORED) -> DataFrame:
    present = [c for c in cols if c in features.columns]
    long = stack_values(features, present)
    basic = long.groupBy("feature").agg(F.avg("value").alias("mean"),
                                        F.stddev_samp("value").alias("std"),
                                        F.min("value").alias("min"),
                                        F.max("value").alias("max"))
    med = quantile_columns(long, ["feature"], {"median": 0.5})
    return basic.join(med, "feature", "left").select("feature", "mean", "std", "min", "max",
                                                     "median")


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("report_date", T.StringType()),
    T.StructField("total_customers_scored", T.LongType()),
    T.StructField("mean_churn_probability", T.DoubleType()),
    T.StructField("std_churn_probability", T.DoubleType()),
    T.StructField("median_churn_probability", T.DoubleType()),
    T.StructField("p90_churn_probability", T.DoubleType()),
    T.StructField("critical_risk_count", T.LongType()),
    T.StructField("high_risk_count", T.LongType()),
    T.StructField("medium_risk_count", T.LongType()),
    T.StructField("low_risk_count", T.LongType()),
    T.StructField("ml_rule_agreement_rate", T.DoubleType()),
])
HISTORY_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]


def monitoring_snapshot(preds: DataFrame, report_date: str) -> DataFrame:
    """One row: distribution, tier counts, agreement and at-risk fractions."""
    t = with_tiers(preds)
    tier = F.col("ml_risk_tier")
    n = F.count(F.lit(1))
    same = F.col("rule_risk_tier") == F.col("ml_simplified_tier")
    basic = t.agg(
        n.alias("total_customers_scored"),
        F.coalesce(F.avg("churn_probability"), F.lit(0.0)).alias("mean_churn_probability"),
        F.coalesce(F.stddev_samp("churn_probability"), F.lit(0.0)).alias("std_churn_probability"),
        F.count_if(tier == "Critical").alias("critical_risk_count"),
        F.count_if(tier == "High").alias("high_risk_count"),
        F.count_if(tier == "Medium").alias("medium_risk_count"),
        F.count_if(tier == "Low").alias("low_risk_count"),
        F.coalesce(F.try_divide(F.count_if(same).cast("double"), F.when(n > 0, n)), F.lit(0.0))
        .alias("ml_rule_agreement_rate"))
    q = exact_quantiles(stack_values(preds, ["churn_probability"]), ["feature"], [0.5, 0.9])
    qs = q.agg(F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
               F.max(F.when(F.col("q") == 0.9, F.col("value"))).alias("p90"))
    total = F.col("total_customers_scored")

    def frac(c: Column) -> Column:
        return F.try_divide(c.cast("double"), F.when(total > 0, total))

    return attach_row(basic, qs).select(
        F.lit(report_date).alias("report_date"), "total_customers_scored",
        "mean_churn_probability", "std_churn_probability",
        F.coalesce("median", F.lit(0.0)).alias("median_churn_probability"),
        F.coalesce("p90", F.lit(0.0)).alias("p90_churn_probability"),
        "critical_risk_count", "high_risk_count", "medium_risk_count", "low_risk_count",
        "ml_rule_agreement_rate",
        frac(F.col("critical_risk_count")).alias("critical_pct"),
        frac(F.col("high_risk_count")).alias("high_pct"),
        frac(F.col("critical_risk_count") + F.col("high_risk_count")
             + F.col("medium_risk_count")).alias("at_risk_pct"))


# (level, metric, snapshot column, threshold, direction); all tests strict.
ALERT_RULES = [
    ("ALERT", "critical_risk_pct", "critical_pct", 0.15, ">"),
    ("ALERT", "high_risk_pct", "high_pct", 0.25, ">"),
    ("ALERT", "ml_rule_agreement_rate", "ml_rule_agreement_rate", 0.60, "<"),
    ("WARNING", "mean_churn_probability", "mean_churn_probability", 0.50, ">"),
    ("WARNING", "at_risk_pct", "at_risk_pct", 0.50, ">"),
]

# (rec_id, action, snapshot column, threshold, direction); None = always.
RECOMMENDATION_RULES = [
    (1, "review_critical_customers", "critical_pct", 0.10, ">"),
    (2, "investigate_drift_retrain", "ml_rule_agreement_rate", 0.70, "<"),
    (3, "launch_engagement_campaign", "mean_churn_probability", 0.40, ">"),
    (4, "add_retention_capacity", "at_risk_pct", 0.40, ">"),
    (5, "run_monitoring_weekly", None, None, None),
    (6, "schedule_automated_monitoring", None, None, None),
]


def _fires(value: Column, threshold: float, direction: str) -> Column:
    cmp = value > F.lit(threshold) if direction == ">" else value < F.lit(threshold)
    return F.coalesce(cmp, F.lit(False))


def threshold_alerts(snapshot: DataFrame, *keep: str) -> DataFrame:
    """One row per rule that the snapshot breaks, with its columns ``keep`` in front."""
    rules = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(metric).alias("metric"),
                               F.col(col).cast("double").alias("value"),
                               F.lit(th).alias("threshold"),
                               _fires(F.col(col), th, d).alias("_fires"))
                      for level, metric, col, th, d in ALERT_RULES])
    return (snapshot.select(*keep, F.inline(rules)).where("_fires")
            .select(*keep, "level", "metric", "value", "threshold"))


def monitoring_recommendations(snapshot: DataFrame) -> DataFrame:
    recs = []
    for rec_id, action, col, th, d in RECOMMENDATION_RULES:
        fires = F.lit(True) if col is None else _fires(F.col(col), th, d)
        recs.append(F.struct(F.lit(rec_id).alias("rec_id"), F.lit(action).alias("action"),
                             fires.alias("_fires")))
    return (snapshot.select(F.inline(F.array(*recs))).where("_fires")
            .select(F.col("rec_id").cast("int").alias("rec_id"), "action").orderBy("rec_id"))


def append_history(snapshot: DataFrame, path: str) -> None:
    """Append the snapshot, without its *_pct columns, to the history table
    at ``path``; the first append creates it."""
    snapshot.select(*HISTORY_COLUMNS).write.mode("append").parquet(path)


def append_alerts(snapshot: DataFrame, path: str) -> None:
    """Append the alerts that the snapshot raises, under its report date."""
    threshold_alerts(snapshot, "report_date").write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def recent_history(history: DataFrame, n: int = 10) -> DataFrame:
    return history.orderBy(F.desc("report_date")).limit(n).select(*HISTORY_COLUMNS)


def history_trend(history: DataFrame) -> DataFrame:
    """Trend by report date with the change in mean; empty below two snapshots.

    The history holds one row per daily run, so ordering it in one window
    stays small however many customers each run scored.
    """
    w = Window.orderBy("report_date")
    counted = history.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return (counted.where(F.col("_n") >= 2).select(
        "report_date", "mean_churn_probability", "critical_risk_count", "high_risk_count",
        "ml_rule_agreement_rate", "total_customers_scored",
        (F.col("mean_churn_probability") - F.lag("mean_churn_probability").over(w))
        .alias("change_in_mean")).orderBy("report_date"))


def prediction_trend(history: DataFrame) -> DataFrame:
    """Per scoring date of a stacked predictions history."""
    tier = F.col("ml_risk_tier")
    return (history.groupBy("scoring_date").agg(
        F.round(F.avg("churn_probability"), 3).alias("avg_probability"),
        F.count_if(tier.isin("High", "Critical")).alias("high_count"),
        F.count_if(tier == "Medium").alias("medium_count"),
        F.count(F.lit(1)).alias("total_customers"))
        .orderBy("scoring_date"))

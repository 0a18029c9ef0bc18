"""Dashboard reports over the segment summary, features and worklist.

The segment summary has at most a few hundred rows, so these reports are
cheap; the ones over features or the worklist are single aggregates with a
partial step.  Top-k reports sort with a full tie-break (the customer key)
so their output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import dollars, exact_sum, first_match
from churnscope.operators.segments import (ACTIVITY_BAND_ELSE, ACTIVITY_BANDS,
                                           HEALTH_BAND_ELSE, HEALTH_BANDS, SCORE_BAND_ELSE,
                                           SCORE_BANDS, THREE_WAY_RISK, THREE_WAY_RISK_ELSE,
                                           scale_at_least)

RISK_SEGMENT_ORDER = ["High Risk", "Medium Risk", "Low Risk", "Minimal Risk"]
TENURE_ORDER = ["New", "Established", "Loyal", "Long-term"]


def _order(c: Column, labels: list[str], default: int | None = None) -> Column:
    pairs = [(c == v, i + 1) for i, v in enumerate(labels)]
    return first_match(pairs, default).cast("int")


def _dimension(seg: DataFrame, name: str) -> DataFrame:
    return seg.where(F.col("dimension") == name)


def _r1(c: str | Column) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, 1)


def _at_risk_value(seg: DataFrame) -> Column:
    return exact_sum(F.when((F.col("dimension") == "risk_segment")
                        & F.col("dimension_value").isin("High Risk", "Medium Risk"),
                        F.col("total_value")))


def _adoption(seg: DataFrame) -> Column:
    digital = F.col("dimension") == "digital_status"
    active = F.sum(F.when(digital & (F.col("dimension_value") == "Digitally Active"),
                          F.col("customer_count")).otherwise(0))
    total = F.sum(F.when(digital, F.col("customer_count")).otherwise(0))
    return F.round(F.try_divide(active * 100.0, F.when(total > 0, total)), 1)


def executive_kpis(seg: DataFrame) -> DataFrame:
    overall = F.col("dimension") == "overall"
    return seg.agg(
        F.max(F.when(overall, F.col("customer_count"))).cast("bigint").alias("total_customers"),
        F.max(F.when(overall, F.col("high_risk_count"))).cast("bigint")
        .alias("high_risk_customers"),
        F.max(F.when(overall, F.col("medium_risk_count"))).cast("bigint")
        .alias("medium_risk_customers"),
        _r1(F.max(F.when(overall, F.col("avg_risk_score")))).alias("avg_risk_score"),
        F.coalesce(_at_risk_value(seg), F.lit(0.0)).cast("double").alias("at_risk_revenue"),
        _adoption(seg).cast("double").alias("digital_adoption_pct"))


def kpi_cards(seg: DataFrame) -> DataFrame:
    k = executive_kpis(seg)
    def card(metric: str, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"))

    cards = F.array(
        card("total_customers", F.col("total_customers").cast("string")),
        card("high_risk_customers", F.col("high_risk_customers").cast("string")),
        card("medium_risk_customers", F.col("medium_risk_customers").cast("string")),
        card("avg_risk_score", F.col("avg_risk_score").cast("string")),
        card("at_risk_revenue", dollars("at_risk_revenue")),
        card("digital_adoption_rate",
             F.concat(F.col("digital_adoption_pct").cast("string"), F.lit("%"))))
    return k.select(F.inline(cards))


def risk_distribution(seg: DataFrame) -> DataFrame:
    r = _dimension(seg, "risk_segment")
    everyone = Window.partitionBy()
    return r.select(
        F.col("dimension_value").alias("risk_segment"), "customer_count",
        _r1(F.col("customer_count") * 100.0 / F.sum("customer_count").over(everyone))
        .alias("percentage"),
        F.col("total_value").alias("segment_value"),
        _r1("avg_risk_score").alias("avg_score"),
        _order(F.col("dimension_value"), RISK_SEGMENT_ORDER).alias("sort_order"),
    ).orderBy("sort_order")


def _pct(num: Column, den: Column) -> Column:
    return _r1(F.try_divide(num * 100.0, F.when(den > 0, den)))


def risk_by_territory(seg: DataFrame) -> DataFrame:
    return _dimension(seg, "territory").select(
        F.col("dimension_value").alias("territory"), "customer_count",
        _r1("avg_risk_score").alias("avg_risk_score"), "high_risk_count",
        _pct(F.col("high_risk_count"), F.col("customer_count")).alias("high_risk_pct"),
    ).orderBy(F.desc("avg_risk_score"), F.asc_nulls_first("territory"))


def risk_by_customer_group(seg: DataFrame) -> DataFrame:
    return _dimension(seg, "customer_group").select(
        F.col("dimension_value").alias("customer_group"), "customer_count",
        _r1("avg_risk_score").alias("avg_risk_score"), "high_risk_count",
        "medium_risk_count",
        _pct(F.col("high_risk_count") + F.col("medium_risk_count"),
             F.col("customer_count")).alias("at_risk_pct"),
    ).orderBy(F.desc("avg_risk_score"), F.asc_nulls_first("customer_group"))


def risk_by_tenure(seg: DataFrame) -> DataFrame:
    return _dimension(seg, "tenure_segment").select(
        F.col("dimension_value").alias("tenure_segment"), "customer_count",
        _r1("avg_risk_score").alias("avg_risk_score"),
        _r1("avg_engagement_score").alias("avg_engagement_score"), "high_risk_count",
        _order(F.col("dimension_value"), TENURE_ORDER).alias("sort_order"),
    ).orderBy("sort_order")


def risk_by_digital_status(seg: DataFrame) -> DataFrame:
    return _dimension(seg, "digital_status").select(
        F.col("dimension_value").alias("digital_status"), "customer_count",
        _r1("avg_risk_score").alias("avg_risk_score"),
        _r1("avg_engagement_score").alias("avg_engagement_score"),
        "total_value", "high_risk_count",
    ).orderBy(F.desc("avg_risk_score"), "digital_status")


def risk_snapshot(seg: DataFrame) -> DataFrame:
    return _dimension(seg, "risk_segment").select(
        F.lit("Current").alias("period"),
        F.to_date("aggregated_at").alias("snapshot_date"),
        F.col("dimension_value").alias("risk_segment"), "customer_count",
        _r1("avg_risk_score").alias("avg_risk_score"),
        _order(F.col("dimension_value"), RISK_SEGMENT_ORDER[:3], 4).alias("sort_order"),
    ).orderBy("sort_order", "risk_segment")


def risk_score_bands(features: DataFrame) -> DataFrame:
    s = F.col("churn_risk_score")
    band = first_match([(s >= lo, label) for lo, label, _ in SCORE_BANDS], SCORE_BAND_ELSE[0])
    rank = first_match([(s >= lo, r) for lo, _, r in SCORE_BANDS], SCORE_BAND_ELSE[1])
    return (features.select(band.alias("risk_band"), rank.cast("int").alias("band_rank"))
            .groupBy("risk_band", "band_rank")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy("band_rank"))


def _top(worklist: DataFrame, n: int) -> DataFrame:
    """The n highest priorities, customer key as the tie-break (a top-k sort)."""
    return worklist.orderBy(F.desc("priority_score"), F.asc("unified_customer_id")).limit(n)


def _ranked(df: DataFrame, name: str) -> DataFrame:
    # At most n rows after the top-k, so one ordered window is cheap here.
    w = Window.orderBy(F.desc("priority_score"), F.asc("unified_customer_id"))
    return df.withColumn(name, F.row_number().over(w))


def top_priority_customers(worklist: DataFrame, n: int = 50) -> DataFrame:
    top = _ranked(_top(worklist, n), "priority_rank")
    return top.select(
        F.col("priority_rank").cast("int").alias("priority_rank"), "unified_customer_id",
        "customer_name", "email", "territory", "risk_category",
        F.col("churn_risk_score").alias("risk_score"),
        dollars("lifetime_value").alias("lifetime_value"),
        "risk_factors", "recommended_action",
        F.col("days_since_last_transaction").alias("days_inactive"),
        F.coalesce(F.date_format("last_transaction_date", "MMM dd, yyyy"),
                   F.lit("Never")).alias("last_activity"),
    ).orderBy("priority_rank")


def worklist_by_category(worklist: DataFrame) -> DataFrame:
    return (worklist.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_sum("lifetime_value").alias("total_value_at_risk"),
        _r1(F.avg("churn_risk_score")).alias("avg_risk_score"),
        F.round(F.avg("days_since_last_transaction").cast("decimal(30,10)"), 0)
        .cast("double").alias("avg_days_inactive"))
        .withColumn("sort_order", _order(F.col("risk_category"), ["Critical", "High"], 3))
        .orderBy("sort_order"))


def worklist_by_action(worklist: DataFrame) -> DataFrame:
    return (worklist.groupBy("recommended_action").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_sum("lifetime_value").alias("total_value"),
        _r1(F.avg("churn_risk_score")).alias("avg_risk_score"))
        .orderBy(F.desc("customer_count"), "recommended_action"))


def complaint_worklist(worklist: DataFrame, n: int = 20) -> DataFrame:
    hits = worklist.where(F.col("risk_factors").contains("complaint"))
    top = _ranked(_top(hits, n), "rank")
    return top.select(
        F.col("rank").cast("int").alias("rank"), "unified_customer_id", "customer_name",
        "email", "territory", "risk_category", "churn_risk_score", "lifetime_value",
        "risk_factors").orderBy("rank")


def digital_engagement_summary(features: DataFrame) -> DataFrame:
    """Two rows, always: with and without an app session in the last 30 days."""
    s = F.col("sessions_last_30d")
    active = s > 0
    inactive = ~active | s.isNull()

    def side(cond: Column, label: str, with_sessions: bool):
        risk = F.when(cond, F.col("churn_risk_score"))
        health = F.when(cond, F.col("engagement_health_score"))
        n = F.count_if(cond)
        sessions = F.when(cond, s)
        return F.struct(
            F.lit(label).alias("segment"), n.alias("customers"),
            _r1(F.avg(risk)).alias("avg_risk_score"),
            _r1(F.avg(health)).alias("avg_engagement_score"),
            (F.coalesce(F.sum(sessions), F.lit(0)) if with_sessions else F.lit(0))
            .cast("bigint").alias("total_sessions_30d"),
            (_r1(F.avg(sessions)) if with_sessions else F.lit(0.0))
            .cast("double").alias("avg_sessions_per_customer"))

    both = features.agg(F.array(side(active, "Digital Active", True),
                                side(inactive, "Not Digital Active", False)).alias("rows"))
    return both.select(F.inline("rows"))


def engagement_bands(features: DataFrame) -> DataFrame:
    h = F.col("engagement_health_score")
    band = first_match([(h >= lo, label) for lo, label in HEALTH_BANDS], HEALTH_BAND_ELSE)
    return (features.groupBy(band.alias("engagement_band"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 _r1(F.avg("churn_risk_score")).alias("avg_risk_score"))
            .orderBy("avg_risk_score", "engagement_band"))


def activity_bands(features: DataFrame) -> DataFrame:
    d = F.col("days_since_last_transaction")
    label = first_match([(d <= hi, lab) for hi, lab, _ in ACTIVITY_BANDS], ACTIVITY_BAND_ELSE[0])
    rank = first_match([(d <= hi, r) for hi, _, r in ACTIVITY_BANDS], ACTIVITY_BAND_ELSE[1])
    return (features.groupBy(label.alias("activity_status"),
                             rank.cast("int").alias("band_rank"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 _r1(F.avg("churn_risk_score")).alias("avg_risk_score"),
                 exact_sum("total_transaction_amount").alias("total_value"))
            .orderBy("band_rank"))


def risk_engagement_points(features: DataFrame) -> DataFrame:
    s = F.col("churn_risk_score")
    return features.where(F.col("engagement_health_score").isNotNull()).select(
        "unified_customer_id", "churn_risk_score", "engagement_health_score",
        F.col("total_transaction_amount").alias("value"),
        scale_at_least(s, THREE_WAY_RISK, THREE_WAY_RISK_ELSE).alias("risk_category"))


def portfolio_measures(features: DataFrame, c360: DataFrame, by: str = "territory") -> DataFrame:
    """Portfolio measures per value of ``by`` plus one total row (is_total)."""
    j = features.select("unified_customer_id", "churn_risk_score",
                        "total_transaction_amount").join(
        c360.select("unified_customer_id", by, "is_digitally_active"), "unified_customer_id")
    s = F.col("churn_risk_score")

    def measures():
        n = F.count(F.lit(1))
        return [n.alias("customers"),
                F.count_if(s >= 60).alias("high_risk_count"),
                F.count_if(s >= 40).alias("at_risk_count"),
                F.coalesce(exact_sum(F.when(s >= 40, F.col("total_transaction_amount"))),
                           F.lit(0.0)).cast("double").alias("value_at_risk"),
                F.avg(s).cast("double").alias("avg_risk_score"),
                F.try_divide(F.count_if(F.col("is_digitally_active")) * 100.0,
                             F.when(n > 0, n)).cast("double").alias("digital_adoption_pct")]

    slices = j.groupBy(by).agg(*measures()).withColumn("is_total", F.lit(False))
    total = j.agg(*measures()).select(F.lit(None).cast("string").alias(by),
                                      F.lit(True).alias("is_total"), "*")
    cols = [by, "is_total", "customers", "high_risk_count", "at_risk_count",
            "value_at_risk", "avg_risk_score", "digital_adoption_pct"]
    return slices.select(*cols).unionByName(total.select(*cols))

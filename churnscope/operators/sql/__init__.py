"""Reference SQL for the operators, as DuckDB-dialect statements.

Each ``<name>.sql`` states what one operator returns, reading the raw extract
tables (registered under their own names) or other statements of this folder.
``reference_sql(name)`` inlines those as a ``WITH`` chain, so every statement
runs on its own.  The test suite compares the Spark operators with them.
Run stamps (``updated_at`` and similar) are left out: they are the run instant.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Statements each statement reads (besides the raw extracts).
DEPENDS: dict[str, list[str]] = {
    "dim_customer_unified": [],
    "customer_identity_bridge": [],
    "dim_geography": [],
    "dim_product": [],
    "fct_transactions": ["dim_customer_unified"],
    "fct_support_cases": ["dim_customer_unified"],
    "fct_digital_engagement": ["dim_customer_unified"],
    "transaction_metrics": ["fct_transactions"],
    "support_metrics": ["fct_support_cases"],
    "engagement_metrics": ["fct_digital_engagement"],
    "customer_360": ["dim_customer_unified", "transaction_metrics", "support_metrics",
                     "engagement_metrics"],
    "customer_features": ["customer_360"],
    "demographic_features": ["customer_features"],
    "behaviour_features": ["customer_features"],
    "engagement_health_score": ["customer_features"],
    "churn_risk_score": ["customer_features"],
    "agg_churn_by_segment": ["customer_features", "customer_360"],
    "high_risk_customers": ["customer_features", "customer_360"],
    "executive_kpis": ["agg_churn_by_segment"],
    "kpi_cards": ["executive_kpis"],
    "risk_distribution": ["agg_churn_by_segment"],
    "risk_by_territory": ["agg_churn_by_segment"],
    "risk_by_customer_group": ["agg_churn_by_segment"],
    "risk_by_tenure": ["agg_churn_by_segment"],
    "risk_by_digital_status": ["agg_churn_by_segment"],
    "risk_snapshot": ["agg_churn_by_segment"],
    "risk_score_bands": ["customer_features"],
    "top_priority_customers": ["high_risk_customers"],
    "worklist_by_category": ["high_risk_customers"],
    "worklist_by_action": ["high_risk_customers"],
    "complaint_worklist": ["high_risk_customers"],
    "digital_engagement_summary": ["customer_features"],
    "engagement_bands": ["customer_features"],
    "activity_bands": ["customer_features"],
    "risk_engagement_points": ["customer_features"],
    "portfolio_measures": ["customer_features", "customer_360"],
    "churn_label": ["customer_features"],
    "interaction_features": ["customer_features"],
    "model_inputs": ["customer_features", "interaction_features"],
    "feature_matrix": ["model_inputs"],
    "cap_outliers": ["model_inputs"],
    "stratified_split": ["churn_label"],
    "capped_training_inputs": ["model_inputs", "stratified_split", "cap_outliers"],
    "robust_scale": ["capped_training_inputs"],
    "class_weights": ["stratified_split"],
    "describe_numeric": ["customer_features"],
    "missing_values": ["customer_360"],
    "value_counts": ["customer_360"],
    "feature_histograms": ["customer_features"],
    "correlation_matrix": ["customer_features"],
    "target_correlation": ["customer_features", "churn_label"],
    "box_stats": ["customer_features", "churn_label"],
    "feature_stats": ["customer_features"],
    "revenue_trend": ["fct_transactions"],
    "login_complaint_risk": ["dim_customer_unified", "fct_support_cases"],
    "match_phone_or_email": [],
    "orphan_references": [],
    "proxy_predictions": ["customer_features", "churn_label"],
    "held_out_proxy": ["stratified_split", "churn_label"],
    "binary_metrics": ["held_out_proxy"],
    "classification_report": ["held_out_proxy"],
    "confusion_matrix": ["held_out_proxy"],
    "roc_curve": ["held_out_proxy"],
    "pr_curve": ["held_out_proxy"],
    "high_risk_ml_customers": ["proxy_predictions", "customer_360"],
    "scoring_summary": ["proxy_predictions"],
    "ml_vs_rule_shares": ["proxy_predictions"],
    "probability_stats": ["proxy_predictions"],
    "tier_stats": ["proxy_predictions"],
    "prediction_tiers": ["proxy_predictions"],
    "agreement_matrix": ["prediction_tiers"],
    "agreement_pivot": ["prediction_tiers"],
    "agreement_rate": ["prediction_tiers"],
    "disagreements": ["prediction_tiers"],
    "probability_histogram": ["proxy_predictions"],
    "probability_ecdf": ["proxy_predictions"],
    "linear_trend": ["proxy_predictions"],
    "model_monitoring_run": ["prediction_tiers"],
    "threshold_alerts": ["model_monitoring_run"],
    "monitoring_recommendations": ["model_monitoring_run"],
    "bronze_ingestion": [],
    "resolve_people": [],
    "cohort_retention": ["fct_transactions"],
    "quarantine_bad_rows": [],
}


def register(name: str, depends: list[str]) -> None:
    DEPENDS[name] = depends


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name``."""
    chain: list[str] = []
    _order(name, chain)
    deps = chain[:-1]
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

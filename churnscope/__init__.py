"""Customer-retention analytics on Spark.

The package turns raw extracts of four source systems (ERP, CRM, mobile app,
branch sheets) into one identity per customer, a customer profile, rule-based
and model-based churn risk, worklists, segment reports, data-quality checks
and model monitoring.  Every step is a DataFrame-to-DataFrame function, so a
whole run is one Catalyst plan that Spark partitions and shuffles itself.

Layout:
    sources/    declared extract schemas, readers and writers
    functions/  small column-expression helpers shared by the operators
    operators/  the relational operators (staging, identity, facts, profile,
                features, segments, worklists, reports, profiling, quality)
    ml/         labels, feature preparation, distributed training, metrics
    plans/      end-to-end jobs taking (spark, source_dir)
    streaming/  the Structured Streaming roll-up of app activity
"""

__all__ = ["config"]

"""The warehouse build: extracts -> staging -> silver -> gold.

``Warehouse`` wires the operators together for one folder of extracts and one
``RunConfig``.  Tables are built lazily; the ones many consumers read (the
customer dimension, the profile and the feature table) are materialised once
as Parquet under the cluster's shared checkpoint folder, so reports, training
and scoring reuse them instead of re-running the joins.

``warehouse(spark, source_dir)`` returns the session's cached instance for a
folder, so a run of many reports builds the profile only once.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnscope.config import RunConfig
from churnscope.operators import (dimensions, facts, features, identity, profile,
                                  segments, staging, worklist)
from churnscope.session import ensure_utc, materialise, new_run_dir
from churnscope.sources.extracts import read_extract
from churnscope.sources.schemas import TABLES


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str,
                 cfg: RunConfig | None = None, fmt: str = "parquet",
                 materialize: bool = True):
        ensure_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.cfg = cfg or RunConfig()
        self.fmt = fmt
        self.materialize = materialize
        self._run_dir: str | None = None
        #: What other jobs built from this warehouse and share, by name.
        self.kept: dict = {}

    # -- plumbing ---------------------------------------------------------
    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "warehouse")
        return self._run_dir

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        return materialise(df, os.path.join(self.run_dir, name))

    def extract(self, table: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, table, self.fmt)

    def staged(self, table: str) -> DataFrame:
        return staging.STAGING[table](self.extract(table))

    # -- silver -----------------------------------------------------------
    @cached_property
    def dim_customer_unified(self) -> DataFrame:
        df = identity.dim_customer_unified(
            self.staged("erp_customers"), self.staged("crm_contacts"),
            self.staged("app_sessions"), self.staged("customer_notes"), self.cfg)
        return self._keep(df, "dim_customer_unified")

    @cached_property
    def customer_identity_bridge(self) -> DataFrame:
        return identity.customer_identity_bridge(
            self.staged("erp_customers"), self.staged("crm_contacts"),
            self.staged("app_sessions"))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.dim_geography(self.staged("erp_territories"),
                                        self.staged("branches"), self.cfg)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.staged("erp_items"), self.cfg)

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return facts.fct_transactions(self.staged("erp_invoices"),
                                      self.dim_customer_unified, self.cfg)

    @cached_property
    def fct_support_cases(self) -> DataFrame:
        return facts.fct_support_cases(self.staged("crm_cases"),
                                       self.dim_customer_unified, self.cfg)

    def engagement_counts(self) -> tuple[DataFrame, DataFrame]:
        """Sessions by day and device type, and events by day and type."""
        sessions = self.staged("app_sessions")
        return facts.session_counts(sessions), facts.event_counts(sessions, self.staged("app_events"))

    @cached_property
    def fct_digital_engagement(self) -> DataFrame:
        return facts.fct_digital_engagement(*self.engagement_counts(),
                                            self.dim_customer_unified, self.cfg)

    # -- gold -------------------------------------------------------------
    @property
    def transaction_metrics(self) -> DataFrame:
        return profile.transaction_metrics(self.fct_transactions, self.cfg)

    @property
    def support_metrics(self) -> DataFrame:
        return profile.support_metrics(self.fct_support_cases)

    @property
    def engagement_metrics(self) -> DataFrame:
        return profile.engagement_metrics(self.fct_digital_engagement, self.cfg)

    @cached_property
    def customer_360(self) -> DataFrame:
        df = profile.customer_360(self.dim_customer_unified, self.transaction_metrics,
                                  self.support_metrics, self.engagement_metrics, self.cfg)
        return self._keep(df, "customer_360")

    @cached_property
    def customer_features(self) -> DataFrame:
        return self._keep(features.customer_features(self.customer_360, self.cfg),
                          "customer_features")

    @cached_property
    def agg_churn_by_segment(self) -> DataFrame:
        return self._keep(segments.agg_churn_by_segment(
            self.customer_features, self.customer_360, self.cfg), "agg_churn_by_segment")

    @cached_property
    def high_risk_customers(self) -> DataFrame:
        return self._keep(worklist.high_risk_customers(
            self.customer_features, self.customer_360, self.cfg), "high_risk_customers")

    # -- published objects, in build order -------------------------------
    SILVER = ("customer_identity_bridge", "dim_customer_unified", "dim_geography", "dim_product",
              "fct_transactions", "fct_support_cases", "fct_digital_engagement")
    GOLD = ("customer_360", "customer_features", "agg_churn_by_segment", "high_risk_customers")

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.SILVER}

    def gold_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.GOLD}

    def staging_views(self) -> dict[str, DataFrame]:
        return {f"stg_{t}": self.staged(t) for t in TABLES}


_CACHE: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, source_dir: str, cfg: RunConfig | None = None,
              refresh: bool = False) -> Warehouse:
    """The session's shared warehouse for a folder of extracts and an as-of day.

    ``refresh`` starts a new one, for extracts that landed since the last call.
    """
    cfg = cfg or RunConfig()
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), cfg.as_of)
    wh = _CACHE.get(key)
    if wh is None or refresh:
        wh = Warehouse(spark, source_dir, cfg)
        _CACHE[key] = wh
    return wh

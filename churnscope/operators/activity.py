"""Revenue momentum, login and complaint risk, and how long customers stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import date_lit, dec, exact_sum, norm, ts_lit, whole_days
from churnscope.functions.keys import exact_key, spread_key


def revenue_trend(fct_tx: DataFrame, cfg: RunConfig) -> DataFrame:
    """Active months, revenue in the last 90 days and in days 91-180, change."""
    d = F.col("transaction_date")
    last_start = cfg.as_of_date - dt.timedelta(days=90)
    prior_start = cfg.as_of_date - dt.timedelta(days=180)
    amount = F.col("transaction_amount")
    agg = (fct_tx.where(F.col("unified_customer_id").isNotNull())
           .groupBy("unified_customer_id")
           .agg(F.count_distinct(F.date_trunc("month", d)).alias("active_months"),
                exact_sum(F.when(d >= date_lit(last_start), amount)).alias("revenue_last_90d"),
                exact_sum(F.when(d.between(date_lit(prior_start),
                                           date_lit(last_start - dt.timedelta(days=1))), amount))
                .alias("revenue_prior_90d")))
    last, prior = F.col("revenue_last_90d"), F.col("revenue_prior_90d")
    return agg.select(
        "unified_customer_id", F.col("active_months").cast("bigint").alias("active_months"),
        "revenue_last_90d", "revenue_prior_90d",
        F.when(prior > 0, (last - prior) / prior).otherwise(F.lit(0.0)).alias("revenue_change"))


def login_complaint_risk(dim: DataFrame, customers: DataFrame, contacts: DataFrame,
                         sessions: DataFrame, fct_cases: DataFrame, cfg: RunConfig) -> DataFrame:
    """HIGH/MEDIUM/LOW risk from days since the last app login and recent complaints."""
    as_of = ts_lit(cfg.as_of)
    logins = (sessions.where(F.col("customer_email").isNotNull())
              .groupBy(norm("customer_email").alias("_e"))
              .agg(F.max("session_start_at").alias("last_login")))
    complaints = (fct_cases.where(F.col("unified_customer_id").isNotNull()
                                  & (F.col("created_at") >= ts_lit(cfg.active_cutoff)))
                  .groupBy("unified_customer_id").agg(F.count(F.lit(1)).alias("complaints_90d")))
    base = dim.select("unified_customer_id", "erp_customer_id", "sf_contact_id",
                      norm("email").alias("_e"))
    for key, name in (("_e", "_jk"), ("erp_customer_id", "_erp"), ("sf_contact_id", "_crm")):
        base = spread_key(base, key, "unified_customer_id", name)
    j = (base.join(exact_key(logins, "_e").drop("_e"), ["_jk", "_jk_miss"], "left")
         .join(complaints, "unified_customer_id", "left")
         .join(exact_key(customers, "customer_id", "_erp").select(
             "_erp", "_erp_miss", F.col("created_at").alias("_erp_created")),
             ["_erp", "_erp_miss"], "left")
         .join(exact_key(contacts, "contact_id", "_crm").select(
             "_crm", "_crm_miss", F.col("created_at").alias("_crm_created")),
             ["_crm", "_crm_miss"], "left"))
    login_days = whole_days("last_login", as_of)
    n = F.coalesce(F.col("complaints_90d"), F.lit(0))
    risk = (F.when((login_days > 30) & (n >= 2), "HIGH_RISK")
            .when((login_days > 14) | (n >= 1), "MEDIUM_RISK").otherwise("LOW_RISK"))
    return j.select(
        "unified_customer_id",
        F.coalesce(login_days, F.lit(999)).cast("bigint").alias("days_since_login"),
        n.cast("bigint").alias("complaints_90d"),
        F.timestamp_diff("MONTH", F.coalesce("_erp_created", "_crm_created"), as_of)
        .cast("bigint").alias("tenure_months"),
        risk.alias("risk_level"))


def cohort_retention(fct_tx: DataFrame, until: dt.date) -> DataFrame:
    """For customers by the month of their first transaction: how many still
    transact in each month up to ``until``, and for how much.

    Repeated invoices count once. Months without a transaction have a row too.
    """
    month = F.trunc("transaction_date", "month")
    tx = (fct_tx.where(F.col("unified_customer_id").isNotNull() & F.col("transaction_date").isNotNull())
          .select("transaction_id", "unified_customer_id", month.alias("month"), "transaction_amount")
          .dropDuplicates(["transaction_id"]))
    monthly = tx.groupBy("unified_customer_id", "month").agg(F.sum(dec("transaction_amount", 38, 10)).alias("amount"))
    first = monthly.groupBy("unified_customer_id").agg(F.min("month").alias("cohort_month"))
    active = (monthly.join(first, "unified_customer_id").groupBy("cohort_month", "month")
              .agg(F.count("*").alias("active"), F.sum("amount").cast("double").alias("revenue")))
    last = F.trunc(date_lit(until), "month")
    # a row per cohort and month: bounded by the calendar
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers")).where(F.col("cohort_month") <= last)
    spine = sizes.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    count = F.coalesce("active", F.lit(0)).cast("bigint")
    return spine.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers",
        count.alias("active"), (count / F.col("customers")).alias("active_share"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))

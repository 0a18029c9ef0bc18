"""Data-quality checks: not-null, unique, and references without a parent."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """The rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null key has no parent (left anti join)."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


@dataclass(frozen=True)
class Check:
    object_name: str
    column_name: str
    check_name: str  # 'unique' or 'not_null'
    severity: str = "error"  # 'error' or 'warn'


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check with its failures and status; each table is read once
    for each of its unique columns, and its not-null checks share the first pass."""
    parts = []
    for name in dict.fromkeys(c.object_name for c in checks):
        of_table = [c for c in checks if c.object_name == name]
        nulls = [c for c in of_table if c.check_name == "not_null"]
        for unique in [c for c in of_table if c.check_name == "unique"] or [None]:
            parts.append(_one_pass(tables[name], unique, nulls))
            nulls = []
    return reduce(DataFrame.unionByName, parts).select(
        "object_name", "column_name", "check_name", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"))


def _one_pass(df: DataFrame, unique: Check | None, nulls: list[Check]) -> DataFrame:
    """Failures of a unique check and of not-null checks, from counts per value
    of the unique column (of all rows where there is none)."""
    key = F.col(unique.column_name) if unique else F.lit(0)
    counted = df.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c.column_name).isNull()).alias(f"_null{i}") for i, c in enumerate(nulls)])
    failures = [(c, F.coalesce(F.sum(f"_null{i}"), F.lit(0))) for i, c in enumerate(nulls)]
    if unique:
        failures.append((unique, F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1))))
    totals = counted.agg(*[f.cast("bigint").alias(f"_f{i}") for i, (_, f) in enumerate(failures)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c.object_name).alias("object_name"), F.lit(c.column_name).alias("column_name"),
                 F.lit(c.check_name).alias("check_name"), F.col(f"_f{i}").alias("failures"),
                 F.lit(c.severity).alias("severity"))
        for i, (c, _) in enumerate(failures)])))


# (child table, column, parent table, column): every cross-table reference.
SOURCE_REFERENCES = [
    ("erp_invoices", "customer", "erp_customers", "name"),
    ("erp_customers", "territory", "erp_territories", "name"),
    ("crm_cases", "sf_contact_id", "crm_contacts", "sf_contact_id"),
    ("crm_tasks", "sf_contact_id", "crm_contacts", "sf_contact_id"),
    ("app_events", "session_id", "app_sessions", "id"),
    ("customer_notes", "branch_id", "branches", "branch_id"),
]


def orphan_references(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per reference and orphan value: how many child rows hold it."""
    parts = []
    for child, fk, parent, pk in SOURCE_REFERENCES:
        orphans = check_relationships(extracts[child].select(fk), fk,
                                      extracts[parent], pk)
        parts.append(orphans.groupBy(F.col(fk).alias("orphan_value"))
                     .agg(F.count(F.lit(1)).alias("child_rows"))
                     .select(F.lit(f"{child}.{fk}").alias("relation"), "orphan_value",
                             "child_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _both(obj: str, col: str) -> list[Check]:
    return [Check(obj, col, "unique"), Check(obj, col, "not_null")]


# The declared checks of a warehouse build: keys of every staging view
# (territories aside), the reference columns that must be present, and the
# keys of the silver and gold tables.  A missing customer on an invoice fact
# is only a warning: invoices of unknown customers are kept on purpose.
DECLARED_CHECKS: list[Check] = [
    *_both("stg_erp_customers", "customer_id"),
    *_both("stg_erp_items", "product_id"),
    *_both("stg_erp_invoices", "transaction_id"),
    Check("stg_erp_invoices", "customer_id", "not_null"),
    *_both("stg_crm_contacts", "contact_id"),
    *_both("stg_crm_cases", "case_id"),
    *_both("stg_crm_tasks", "task_id"),
    *_both("stg_app_sessions", "session_id"),
    *_both("stg_app_events", "event_id"),
    *_both("stg_branches", "branch_id"),
    *_both("stg_customer_notes", "note_id"),
    Check("stg_customer_notes", "customer_email", "not_null"),
    *_both("dim_customer_unified", "unified_customer_id"),
    *_both("dim_geography", "geography_key"),
    *_both("dim_product", "product_key"),
    *_both("fct_transactions", "transaction_key"),
    Check("fct_transactions", "unified_customer_id", "not_null", "warn"),
    *_both("fct_support_cases", "case_key"),
    *_both("fct_digital_engagement", "engagement_key"),
    Check("fct_digital_engagement", "unified_customer_id", "not_null"),
    Check("customer_identity_bridge", "unified_customer_id", "not_null"),
    *_both("customer_360", "unified_customer_id"),
    *_both("customer_features", "unified_customer_id"),
    *_both("high_risk_customers", "unified_customer_id"),
]

"""Staging: one projection per extract.

Renames source fields to the warehouse vocabulary and parses text times and
dates (UTC; values that do not parse become null).  Bronze load stamps, when
present, become ``source_system`` and ``ingested_at``.  Each function is a
single lazy ``select``; Catalyst folds it into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import parse_date, parse_ts


def _stamps(df: DataFrame) -> list[Column]:
    out = []
    if "_source_system" in df.columns:
        out.append(F.col("_source_system").alias("source_system"))
    if "_ingested_at" in df.columns:
        out.append(F.col("_ingested_at").alias("ingested_at"))
    return out


def stg_erp_customers(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("name").alias("customer_id"), "customer_name", "customer_type",
        "customer_group", "territory", "gender",
        F.col("mobile_no").alias("mobile_phone"), F.col("email_id").alias("email"),
        "website", parse_ts("creation").alias("created_at"),
        parse_ts("modified").alias("modified_at"), *_stamps(df))


def stg_erp_invoices(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("name").alias("transaction_id"), F.col("customer").alias("customer_id"),
        "customer_name", parse_date("posting_date").alias("transaction_date"),
        parse_date("due_date").alias("due_date"), "territory",
        F.col("grand_total").alias("transaction_amount"),
        F.col("status").alias("transaction_status"), "docstatus",
        parse_ts("creation").alias("created_at"),
        parse_ts("modified").alias("modified_at"), *_stamps(df))


def stg_erp_items(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("name").alias("product_id"), "item_code",
        F.col("item_name").alias("product_name"),
        F.col("item_group").alias("product_group"), "standard_rate", "description",
        parse_ts("creation").alias("created_at"),
        parse_ts("modified").alias("modified_at"), *_stamps(df))


def stg_erp_territories(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("name").alias("territory_code"), F.col("name").alias("territory_name"),
        "parent_territory", parse_ts("creation").alias("created_at"),
        parse_ts("modified").alias("modified_at"), *_stamps(df))


def sf_full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space, last name; null parts become empty, no trimming."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "),
                    F.coalesce(F.col(last), F.lit("")))


def stg_crm_contacts(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("sf_contact_id").alias("contact_id"), "first_name", "last_name",
        sf_full_name().alias("full_name"), "email", "phone", "description",
        "lead_source", parse_ts("created_date").alias("created_at"),
        parse_ts("modified_date").alias("modified_at"), *_stamps(df))


def stg_crm_cases(df: DataFrame) -> DataFrame:
    closed = parse_ts("closed_date")
    return df.select(
        F.col("sf_case_id").alias("case_id"), F.col("sf_contact_id").alias("contact_id"),
        F.col("subject").alias("case_subject"),
        F.col("description").alias("case_description"),
        F.col("type").alias("case_type"), F.col("status").alias("case_status"),
        F.col("priority").alias("case_priority"), F.col("origin").alias("case_origin"),
        closed.isNotNull().alias("is_closed"), closed.alias("closed_at"),
        parse_ts("created_date").alias("created_at"), *_stamps(df))


def stg_crm_tasks(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("sf_task_id").alias("task_id"), F.col("sf_contact_id").alias("contact_id"),
        F.col("subject").alias("task_subject"),
        F.col("description").alias("task_description"),
        F.col("status").alias("task_status"), F.col("priority").alias("task_priority"),
        parse_date("activity_date").alias("activity_date"), *_stamps(df))


def stg_app_sessions(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").alias("session_id"), F.col("user_email").alias("customer_email"),
        parse_ts("session_start").alias("session_start_at"),
        parse_ts("session_end").alias("session_end_at"),
        "device_type", "app_version", "platform",
        parse_ts("created_at").alias("created_at"), *_stamps(df))


def stg_app_events(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").alias("event_id"), "session_id",
        F.col("user_email").alias("customer_email"), "event_type",
        parse_ts("event_timestamp").alias("event_at"), "event_data",
        parse_ts("created_at").alias("created_at"), *_stamps(df))


def stg_branches(df: DataFrame) -> DataFrame:
    return df.select(
        "branch_id", "branch_name", "region", "manager_name", "staff_count",
        parse_date("opened_date").alias("opened_date"), "performance_rating",
        *_stamps(df))


def stg_customer_notes(df: DataFrame) -> DataFrame:
    return df.select(
        "note_id", "customer_email", "branch_id",
        parse_date("note_date").alias("note_date"), "note_type", "note_text",
        "created_by", *_stamps(df))


STAGING = {
    "erp_customers": stg_erp_customers,
    "erp_invoices": stg_erp_invoices,
    "erp_items": stg_erp_items,
    "erp_territories": stg_erp_territories,
    "crm_contacts": stg_crm_contacts,
    "crm_cases": stg_crm_cases,
    "crm_tasks": stg_crm_tasks,
    "app_sessions": stg_app_sessions,
    "app_events": stg_app_events,
    "branches": stg_branches,
    "customer_notes": stg_customer_notes,
}

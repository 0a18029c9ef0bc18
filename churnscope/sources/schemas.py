"""Declared schemas of the eleven source extracts.

Times and dates arrive as text exactly as each source renders them and stay
text here; staging parses them.  Declaring the schema avoids a schema
inference pass over the data and pins the types between loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "erp_customers": _schema(
        ("name", S), ("customer_name", S), ("customer_type", S), ("customer_group", S),
        ("territory", S), ("gender", S), ("mobile_no", S), ("email_id", S),
        ("website", S), ("creation", S), ("modified", S)),
    "erp_items": _schema(
        ("name", S), ("item_code", S), ("item_name", S), ("item_group", S),
        ("standard_rate", D), ("description", S), ("creation", S), ("modified", S)),
    "erp_territories": _schema(
        ("name", S), ("territory_name", S), ("parent_territory", S),
        ("creation", S), ("modified", S)),
    "erp_invoices": _schema(
        ("name", S), ("customer", S), ("customer_name", S), ("posting_date", S),
        ("due_date", S), ("territory", S), ("grand_total", D), ("status", S),
        ("docstatus", L), ("creation", S), ("modified", S)),
    "crm_contacts": _schema(
        ("sf_contact_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("phone", S), ("description", S), ("lead_source", S),
        ("created_date", S), ("modified_date", S)),
    "crm_cases": _schema(
        ("sf_case_id", S), ("sf_contact_id", S), ("subject", S), ("type", S),
        ("priority", S), ("status", S), ("origin", S), ("description", S),
        ("created_date", S), ("closed_date", S)),
    "crm_tasks": _schema(
        ("sf_task_id", S), ("sf_contact_id", S), ("subject", S), ("priority", S),
        ("status", S), ("activity_date", S), ("description", S)),
    "app_sessions": _schema(
        ("id", S), ("user_email", S), ("session_start", S), ("session_end", S),
        ("created_at", S), ("device_type", S), ("app_version", S), ("platform", S)),
    "app_events": _schema(
        ("id", S), ("session_id", S), ("user_email", S), ("event_type", S),
        ("event_timestamp", S), ("created_at", S), ("event_data", S)),
    "branches": _schema(
        ("branch_id", S), ("branch_name", S), ("region", S), ("manager_name", S),
        ("staff_count", L), ("opened_date", S), ("performance_rating", D)),
    "customer_notes": _schema(
        ("note_id", S), ("customer_email", S), ("branch_id", S), ("note_date", S),
        ("note_type", S), ("note_text", S), ("created_by", S)),
}

# Source system literal per extract, as stamped on bronze tables.
SOURCE_SYSTEM: dict[str, str] = {
    "erp_customers": "erpnext", "erp_items": "erpnext", "erp_territories": "erpnext",
    "erp_invoices": "erpnext",
    "crm_contacts": "salesforce", "crm_cases": "salesforce", "crm_tasks": "salesforce",
    "app_sessions": "supabase", "app_events": "supabase",
    "branches": "google_sheets", "customer_notes": "google_sheets",
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The first column of each extract is its key.
KEYS: dict[str, str] = {t: s.fields[0].name for t, s in SCHEMAS.items()}

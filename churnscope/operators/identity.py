"""Identity resolution: one customer per person across the four systems.

Emails are the only link between systems; they are compared after
lower-casing and trimming spaces.  The ERP is the master: CRM-only and
app-only people appear in the identity bridge but not in the customer
dimension.  Every side is first reduced to one row per matching key, so the
joins are one-to-one however many records share a placeholder email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import identity_key, norm, ts_lit, whole_days
from churnscope.functions.keys import exact_key, spread_key, winner


def app_user_rollup(sessions: DataFrame) -> DataFrame:
    """Per non-null raw app email: sessions, earliest start, latest end."""
    return (sessions.where(F.col("customer_email").isNotNull())
            .groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("total_app_sessions"),
                 F.min("session_start_at").alias("first_app_session"),
                 F.max("session_end_at").alias("last_app_session")))


def notes_rollup(notes: DataFrame) -> DataFrame:
    """Per non-null raw note email: note count and latest note date."""
    return (notes.where(F.col("customer_email").isNotNull())
            .groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("note_count"),
                 F.max("note_date").alias("last_note_date")))


def erp_masters(customers: DataFrame) -> DataFrame:
    """One ERP record per unified key: the lowest ERP id wins."""
    keyed = customers.withColumn(
        "unified_customer_id", identity_key("email", "customer_id"))
    return winner(keyed, "unified_customer_id", "customer_id",
                  ["customer_name", "email", "mobile_phone", "gender", "customer_type",
                   "customer_group", "territory", "created_at"])


def dim_customer_unified(customers: DataFrame, contacts: DataFrame,
                         sessions: DataFrame, notes: DataFrame,
                         cfg: RunConfig) -> DataFrame:
    """The customer dimension from staged ERP, CRM, app and note inputs."""
    erp = spread_key(erp_masters(customers), norm("email"), "unified_customer_id")

    crm = winner(contacts.withColumn("_m", norm("email")).where(F.col("_m").isNotNull()),
                 "_m", "contact_id",
                 ["email", "phone", "lead_source", "created_at", "full_name"])
    crm = exact_key(crm.select(
        "_m", F.col("contact_id").alias("sf_contact_id"),
        F.col("email").alias("crm_email"), F.col("phone").alias("crm_phone"),
        "lead_source", F.col("created_at").alias("crm_created_at"),
        F.col("full_name").alias("sf_name")), "_m").drop("_m")

    app = app_user_rollup(sessions).withColumn("_m", norm("customer_email"))
    app = winner(app, "_m", "customer_email",
                 ["total_app_sessions", "first_app_session", "last_app_session"])
    app = exact_key(app.withColumnRenamed("customer_email", "app_customer_email"),
                    "_m").drop("_m")

    nts = notes_rollup(notes).withColumn("_m", norm("customer_email"))
    nts = winner(nts, "_m", "customer_email", ["note_count", "last_note_date"])
    nts = exact_key(nts.drop("customer_email"), "_m").drop("_m")

    keys = ["_jk", "_jk_miss"]
    joined = erp.join(crm, keys, "left").join(app, keys, "left").join(nts, keys, "left")
    as_of = ts_lit(cfg.as_of)
    return joined.select(
        "unified_customer_id",
        F.col("customer_id").alias("erp_customer_id"),
        "sf_contact_id",
        "app_customer_email",
        F.coalesce("customer_name", "sf_name").alias("customer_name"),
        F.col("customer_name").alias("erp_name"),
        "sf_name",
        F.coalesce("email", "crm_email").alias("email"),
        F.coalesce("mobile_phone", "crm_phone").alias("phone"),
        "gender", "customer_type", "customer_group", "territory", "lead_source",
        F.coalesce("total_app_sessions", F.lit(0)).cast("bigint").alias("total_app_sessions"),
        "first_app_session", "last_app_session",
        F.coalesce(F.col("last_app_session") >= ts_lit(cfg.active_cutoff),
                   F.lit(False)).alias("is_digitally_active"),
        F.coalesce("note_count", F.lit(0)).cast("bigint").alias("note_count"),
        "last_note_date",
        whole_days(F.coalesce("created_at", "crm_created_at"), as_of)
        .cast("bigint").alias("tenure_days"),
        F.lit("ERPNext").alias("primary_source"),
        ts_lit(cfg.run_ts).alias("updated_at"),
    )


def customer_identity_bridge(customers: DataFrame, contacts: DataFrame,
                             sessions: DataFrame) -> DataFrame:
    """Every source identity mapped to its unified key.

    ERP ids and CRM contact ids are keys of their extracts, so they are taken
    as they come; only the app emails need a distinct.

    ERP ids, CRM contact ids and distinct raw app emails, stacked.  Different
    spellings of one email are separate app rows sharing one unified key.
    """
    erp = (customers.where(F.col("customer_id").isNotNull())
           .select(F.lit("ERPNext").alias("source_system"),
                   F.col("customer_id").alias("source_id"),
                   F.col("customer_name").alias("source_name"),
                   identity_key("email", "customer_id").alias("unified_customer_id")))
    crm = (contacts.where(F.col("contact_id").isNotNull())
           .select(F.lit("Salesforce").alias("source_system"),
                   F.col("contact_id").alias("source_id"),
                   F.col("full_name").alias("source_name"),
                   identity_key("email", "contact_id").alias("unified_customer_id")))
    app = (sessions.where(F.col("customer_email").isNotNull())
           .select(F.col("customer_email").alias("source_id")).distinct()
           .select(F.lit("Supabase").alias("source_system"), "source_id",
                   F.lit(None).cast("string").alias("source_name"),
                   identity_key("source_id", "source_id").alias("unified_customer_id")))
    stacked = erp.unionByName(crm).unionByName(app)
    return stacked.select(
        F.md5(F.concat_ws(":", "source_system", "source_id")).alias("surrogate_key"),
        "unified_customer_id", "source_system", "source_id", "source_name")

"""Record linkage of ERP customers and CRM contacts on phone or email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.keys import exact_key, spread_key


def digits(c: str):
    return F.regexp_replace(F.col(c), r"[^0-9]", "")


def match_phone_or_email(erp: DataFrame, crm: DataFrame) -> DataFrame:
    """Pairs matching on digits-only phone or on exact email, plus the
    unmatched records of both sides.

    Each rule is an equi-join (never a join on OR, which would plan as a
    nested loop); the two pair sets are merged on the id pair.
    """
    e = erp.select(F.col("name").alias("erp_customer_id"), "customer_name",
                   digits("mobile_no").alias("_ph"), F.col("email_id").alias("_em"))
    c = crm.select("sf_contact_id", "first_name", "last_name",
                   digits("phone").alias("_ph"), F.col("email").alias("_em"))
    by_phone = (e.where(F.col("_ph").isNotNull()).select("erp_customer_id", "_ph")
                .join(c.where(F.col("_ph").isNotNull()).select("sf_contact_id", "_ph"), "_ph")
                .select("erp_customer_id", "sf_contact_id", F.lit(True).alias("_p")))
    by_email = (e.where(F.col("_em").isNotNull()).select("erp_customer_id", "_em")
                .join(c.where(F.col("_em").isNotNull()).select("sf_contact_id", "_em"), "_em")
                .select("erp_customer_id", "sf_contact_id", F.lit(True).alias("_m")))
    pairs = (by_phone.dropDuplicates(["erp_customer_id", "sf_contact_id"])
             .join(by_email.dropDuplicates(["erp_customer_id", "sf_contact_id"]),
                   ["erp_customer_id", "sf_contact_id"], "full")
             .select("erp_customer_id", "sf_contact_id",
                     F.when(F.col("_p") & F.col("_m"), "both")
                     .when(F.col("_p"), "phone").otherwise("email").alias("match_rule")))
    erp_only = (e.join(pairs.select("erp_customer_id").distinct(), "erp_customer_id", "left_anti")
                .select("erp_customer_id", F.lit(None).cast("string").alias("sf_contact_id"),
                        F.lit("erp_only").alias("match_rule")))
    crm_only = (c.join(pairs.select("sf_contact_id").distinct(), "sf_contact_id", "left_anti")
                .select(F.lit(None).cast("string").alias("erp_customer_id"), "sf_contact_id",
                        F.lit("crm_only").alias("match_rule")))
    rows = pairs.unionByName(erp_only).unionByName(crm_only)
    names_e = e.select("erp_customer_id", F.lower(F.trim("customer_name")).alias("_ne"))
    names_c = c.select("sf_contact_id", F.lower(F.trim(F.concat(
        F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))))
        .alias("_nc"))
    # Unmatched records lack one of the ids: they spread by the other one.
    rows = spread_key(rows, "erp_customer_id", "sf_contact_id", "_erp")
    rows = spread_key(rows, "sf_contact_id", "erp_customer_id", "_crm")
    named = (rows.join(exact_key(names_e, "erp_customer_id", "_erp").drop("erp_customer_id"),
                       ["_erp", "_erp_miss"], "left")
             .join(exact_key(names_c, "sf_contact_id", "_crm").drop("sf_contact_id"),
                   ["_crm", "_crm_miss"], "left"))
    return named.select(
        F.md5(F.concat(F.coalesce("erp_customer_id", F.lit("")), F.lit("|"),
                       F.coalesce("sf_contact_id", F.lit("")))).alias("match_key"),
        "erp_customer_id", "sf_contact_id", "match_rule",
        F.when(F.col("erp_customer_id").isNotNull(), F.col("_ne"))
        .otherwise(F.col("_nc")).alias("normalized_name"))

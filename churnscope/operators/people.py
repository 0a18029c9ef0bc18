"""People behind the records of all source systems.

Two records belong to one person if they share an email or a phone, directly or
through other records. Every record is tied to its values and never to the other
records that have them, so a phone shared by thousands costs thousands of ties
and not their square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import norm
from churnscope.functions.components import connected_components
from churnscope.operators.matching import digits

#: Stands for "no email" in the ERP; many records have it.
PLACEHOLDER_EMAIL = "noemail@placeholder.invalid"
#: Values sort after all records, whose names start with a lower-case letter.
EMAIL, PHONE = "~email:", "~phone:"


def source_records(customers: DataFrame, contacts: DataFrame, sessions: DataFrame, notes: DataFrame) -> DataFrame:
    """``source_system``, ``source_id``, ``email`` and ``phone`` of every record; an app or sheet user is known by email alone."""
    def users(table: DataFrame, system: str, email: str) -> DataFrame:
        known = table.where(F.col(email).isNotNull()).select(F.col(email).alias("source_id")).distinct()
        return known.select(F.lit(system).alias("source_system"), "source_id", F.col("source_id").alias("email"), F.lit(None).cast("string").alias("phone"))

    erp = customers.select(F.lit("erp").alias("source_system"), F.col("name").alias("source_id"), F.col("email_id").alias("email"), F.col("mobile_no").alias("phone"))
    crm = contacts.select(F.lit("crm").alias("source_system"), F.col("sf_contact_id").alias("source_id"), "email", "phone")
    return erp.unionByName(crm).unionByName(users(sessions, "app", "user_email")).unionByName(users(notes, "sheet", "customer_email"))


def _value(kind: str, value: Column) -> Column:
    return F.when(~value.isin("", PLACEHOLDER_EMAIL), F.concat(F.lit(kind), value))


def resolve_people(records: DataFrame) -> DataFrame:
    """Each record with its ``person_id`` and the person's ``record_count``.

    The id is the MD5 of the person's least ``source_system:source_id``, so it
    doesn't depend on the order of rows and stays while that record does.
    Values that are null, blank or the placeholder tie nothing.
    """
    named = records.select("source_system", "source_id", F.concat_ws(":", "source_system", "source_id").alias("record"), "email", "phone")
    values = F.array(_value(EMAIL, norm("email")), _value(PHONE, digits("phone")))
    ties = named.select(F.col("record").alias("a"), F.explode(values).alias("b")).where("b is not null")
    people = connected_components(ties).where(~F.col("id").startswith("~"))
    placed = (named.join(people.withColumnRenamed("id", "record"), "record", "left")
              .select("source_system", "source_id", F.coalesce("component", "record").alias("person")))
    sizes = placed.groupBy("person").agg(F.count("*").alias("record_count"))
    return placed.join(sizes, "person").select("source_system", "source_id", F.md5("person").alias("person_id"), "record_count")

"""Transaction, support-case and daily digital-engagement facts.

Each fact attaches the unified customer id through a one-to-one key (ERP id,
winning CRM contact id, normalised email).  Rows whose link is null are
spread over partitions instead of piling into one (see ``functions.keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import (first_match, norm, null_safe_div, ts_lit, whole_days,
                                          whole_seconds)
from churnscope.functions.keys import exact_key, spread_key

# Case priority -> score; exact, case-sensitive text.
PRIORITY_SCORES = [("High", 3), ("Medium", 2), ("Low", 1)]
#: Optional column of app rows: the first of several dates by which a row had been
#: recorded. Counts are kept apart by it, so one pass serves all the dates.
KNOWN = "known_from"


def fct_transactions(invoices: DataFrame, dim: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every invoice (repeats kept) with its unified customer and calendar parts."""
    link = exact_key(dim.select("erp_customer_id", "unified_customer_id"), "erp_customer_id")
    tx = spread_key(invoices, "customer_id", "transaction_id")
    joined = tx.join(link.drop("erp_customer_id"), ["_jk", "_jk_miss"], "left")
    d = F.col("transaction_date")
    return joined.select(
        F.md5("transaction_id").alias("transaction_key"),
        "unified_customer_id",
        F.col("customer_id").alias("erp_customer_id"),
        "transaction_id", "territory", "transaction_date", "due_date",
        F.year(d).alias("transaction_year"), F.month(d).alias("transaction_month"),
        F.dayofweek(d).alias("transaction_day_of_week"),
        "transaction_amount", "transaction_status", "created_at",
        ts_lit(cfg.run_ts).alias("updated_at"))


def fct_support_cases(cases: DataFrame, dim: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every case with its customer (winning contacts only), score and resolution."""
    link = exact_key(dim.select("sf_contact_id", "unified_customer_id"), "sf_contact_id")
    c = spread_key(cases, "contact_id", "case_id")
    joined = c.join(link.drop("sf_contact_id"), ["_jk", "_jk_miss"], "left")
    score = first_match([(F.col("case_priority") == p, s) for p, s in PRIORITY_SCORES], 0)
    created = F.col("created_at")
    case_date = F.to_date(created)
    return joined.select(
        F.md5("case_id").alias("case_key"), "unified_customer_id",
        F.col("contact_id").alias("sf_contact_id"), "case_id", "case_subject",
        "case_description", "case_type", "case_origin", "case_status", "case_priority",
        "is_closed", score.cast("int").alias("priority_score"), "closed_at",
        F.when(F.col("is_closed"), whole_days(created, "closed_at"))
        .cast("bigint").alias("resolution_days"),
        "created_at", case_date.alias("case_date"),
        F.year(case_date).alias("case_year"), F.month(case_date).alias("case_month"),
        ts_lit(cfg.run_ts).alias("updated_at"))


def engagement_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that count: a raw email and a start that parses."""
    return (sessions
            .where(F.col("customer_email").isNotNull() & F.col("session_start_at").isNotNull())
            .select("session_id", "customer_email",
                    F.to_date("session_start_at").alias("engagement_date"),
                    whole_seconds("session_start_at", "session_end_at").alias("duration_s"),
                    "device_type", *_known(sessions)))


def _known(rows: DataFrame) -> list[str]:
    return [KNOWN] if KNOWN in rows.columns else []


def session_counts(sessions: DataFrame) -> DataFrame:
    """Per raw email, start date and device type: sessions and their durations.

    Session ids are keys of the extract, so a plain count is the distinct count.
    """
    return (engagement_sessions(sessions)
            .groupBy("customer_email", "engagement_date", "device_type", *_known(sessions))
            .agg(F.count("session_id").alias("sessions"),
                 F.sum("duration_s").alias("seconds"),
                 F.count("duration_s").alias("timed_sessions")))


def event_counts(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Events per type, credited to their session's email and start date.

    Events are first reduced to one row per (session, type) with a count, so
    the join to sessions moves at most sessions x types rows, whatever the
    number of events of a busy shared login. An event is known once both it
    and its session are.
    """
    known = _known(events)
    per_session = (events.where(F.col("event_type").isNotNull())
                   .groupBy("session_id", "event_type", *known)
                   .agg(F.count(F.lit(1)).alias("n")))
    s = engagement_sessions(sessions).select("session_id", "customer_email", "engagement_date",
                                             *[F.col(k).alias("_session_known") for k in known])
    credited = per_session.join(s.hint("merge"), "session_id")
    if known:
        credited = credited.withColumn(KNOWN, F.greatest(KNOWN, "_session_known"))
    return (credited.groupBy("customer_email", "engagement_date", "event_type", *known)
            .agg(F.sum("n").alias("events")))


def daily_session_metrics(counts: DataFrame) -> DataFrame:
    """Per raw email and start date: sessions, durations, device types."""
    return (counts.groupBy("customer_email", "engagement_date")
            .agg(F.sum("sessions").alias("session_count"),
                 F.sum("seconds").alias("total_session_duration_seconds"),
                 null_safe_div(F.sum("seconds"), F.sum("timed_sessions"))
                 .alias("avg_session_duration_seconds"),
                 F.count_distinct("device_type").alias("device_types_used")))


def daily_event_metrics(counts: DataFrame) -> DataFrame:
    """Per raw email and start date: typed events and how many types they are of."""
    return (counts.groupBy("customer_email", "engagement_date")
            .agg(F.sum("events").alias("event_count"),
                 F.count_distinct("event_type").alias("unique_event_types")))


def fct_digital_engagement(sessions: DataFrame, events: DataFrame, dim: DataFrame,
                           cfg: RunConfig) -> DataFrame:
    """Daily engagement per raw app email, linked to the customer on norm(email).

    Reads the results of ``session_counts`` and ``event_counts``.
    """
    daily = daily_session_metrics(sessions).join(
        daily_event_metrics(events), ["customer_email", "engagement_date"], "left")
    link = exact_key(dim.select(norm("email").alias("_e"), "unified_customer_id"), "_e")
    daily = spread_key(daily, norm("customer_email"), "customer_email")
    joined = daily.join(link.drop("_e"), ["_jk", "_jk_miss"], "left")
    d = F.col("engagement_date")
    events_n = F.coalesce("event_count", F.lit(0)).cast("bigint")
    score = (F.col("session_count") * 10
             + F.coalesce("total_session_duration_seconds", F.lit(0)) / 60.0
             + events_n * 2)
    return joined.select(
        F.md5(F.concat(F.coalesce("unified_customer_id", "customer_email"), F.lit(":"),
                       F.date_format(d, "yyyy-MM-dd"))).alias("engagement_key"),
        "unified_customer_id", "customer_email", "engagement_date",
        F.year(d).alias("engagement_year"), F.month(d).alias("engagement_month"),
        F.dayofweek(d).alias("engagement_day_of_week"),
        F.col("session_count").cast("bigint").alias("session_count"),
        F.col("total_session_duration_seconds").cast("bigint")
        .alias("total_session_duration_seconds"),
        F.col("avg_session_duration_seconds").cast("double")
        .alias("avg_session_duration_seconds"),
        F.col("device_types_used").cast("bigint").alias("device_types_used"),
        events_n.alias("event_count"),
        F.coalesce("unique_event_types", F.lit(0)).cast("bigint").alias("unique_event_types"),
        score.cast("double").alias("engagement_score"),
        ts_lit(cfg.run_ts).alias("updated_at"))

"""Bronze tables brought up to date from the rows changed since the last load.

Each load saves how far it has seen, per table. The next one reads the rows that
changed since, and those whose time of change doesn't parse, and merges them by
key. A merge can be repeated: the same rows give the same table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import parse_ts
from churnscope.session import latest_version, materialise, new_run_dir, publish, published
from churnscope.sources.bronze import bronze_path, stamp
from churnscope.sources.extracts import read_extract
from churnscope.sources.schemas import KEYS, SCHEMAS

#: The column that says when a row last changed, for the tables that have one.
CHANGED = {
    "erp_customers": "modified", "erp_items": "modified", "erp_territories": "modified", "erp_invoices": "modified",
    "crm_contacts": "modified_date", "app_sessions": "created_at", "app_events": "created_at",
}
SEEN = "load_progress"


def changed_since(rows: DataFrame, table: str, since: int | None) -> DataFrame:
    """Rows changed at ``since`` (microseconds since 1970) or later, or at a time that doesn't parse."""
    changed = parse_ts(CHANGED[table])
    return rows if since is None else rows.where(changed.isNull() | (F.unix_micros(changed) >= since))


def one_per_key(rows: DataFrame, table: str) -> DataFrame:
    """The last changed row of each key; of rows changed at the same time the greatest.

    Taken as a maximum, which is reduced in each task before the shuffle. Rows
    without a key are left out, as nothing could ever replace them.
    """
    own = [f.name for f in SCHEMAS[table].fields]
    last = F.max(F.struct(parse_ts(CHANGED[table]).alias("_changed"), *own)).alias("_last")
    return rows.where(F.col(KEYS[table]).isNotNull()).groupBy(KEYS[table]).agg(last).select("_last.*").drop("_changed")


def merged(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``current`` with each row of ``batch`` in place of the row of its key, or added."""
    return current.join(batch.select(key), key, "left_anti").unionByName(batch, allowMissingColumns=True)


def progress(spark: SparkSession, bronze_dir: str) -> dict[str, int]:
    """The latest change that the last load saw, per table; nothing before the first load."""
    path = os.path.join(bronze_dir, SEEN)
    if latest_version(spark, path) is None:
        return {}
    return {r.table_name: r.seen for r in published(spark, path).select("table_name", F.unix_micros("seen").alias("seen")).collect()}


def save_progress(spark: SparkSession, bronze_dir: str, seen: dict[str, int]) -> None:
    rows = spark.createDataFrame(list(seen.items()), "table_name string, seen long")
    publish(rows.select("table_name", F.timestamp_micros("seen").alias("seen")).coalesce(1), os.path.join(bronze_dir, SEEN))


def load_changes(spark: SparkSession, source_dir: str, bronze_dir: str, loaded_at: dt.datetime,
                 tables: tuple[str, ...] = tuple(CHANGED), fmt: str = "parquet") -> DataFrame:
    """Merge what changed since the last load into the bronze tables.

    Returns for each table how many keys were left as they were, updated and
    inserted, and how many it has now. A table that was never loaded starts
    empty. Progress is saved after all tables, so a load that broke off is
    simply run again.
    """
    seen, report, folder = progress(spark, bronze_dir), [], new_run_dir(spark, "changes")
    for table in tables:
        key, path = KEYS[table], bronze_path(bronze_dir, table)
        source = read_extract(spark, source_dir, table, fmt)
        batch = one_per_key(changed_since(source, table, seen.get(table)), table)
        batch = materialise(stamp(batch, table, loaded_at), os.path.join(folder, table))
        current = published(spark, path) if latest_version(spark, path) else batch.limit(0)
        updated = current.join(batch.select(key), key, "left_semi").count()
        now = publish(merged(current, batch, key), path)
        rows, latest = now.agg(F.count("*"), F.max(F.unix_micros(parse_ts(CHANGED[table])))).first()
        changed = batch.count()
        report.append((table, rows - changed, updated, changed - updated, rows))
        if latest is not None:
            seen[table] = latest
    save_progress(spark, bronze_dir, seen)
    return spark.createDataFrame(report, "table_name string, unchanged bigint, updated bigint, inserted bigint, row_count bigint")

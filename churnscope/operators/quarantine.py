"""Splitting the source tables into clean rows and a quarantine with reasons.

A row is held back if it repeats an earlier one's key, lacks a required value,
has a date that is none, or refers to a row that isn't there or is itself held
back. Faults are found on keys, references and dates alone; whole rows are read
once more to write each where it belongs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import parse_ts
from churnscope.operators.quality import SOURCE_REFERENCES, check_relationships
from churnscope.session import materialise
from churnscope.sources.schemas import KEYS

REQUIRED = {"erp_invoices": "customer", "customer_notes": "customer_email"}
#: Columns that hold dates or times as text, in any table.
DATES = ("creation", "modified", "posting_date", "due_date", "created_date", "modified_date", "closed_date", "activity_date",
         "session_start", "session_end", "created_at", "event_timestamp", "opened_date", "note_date")
#: A date, alone or with a time of day and perhaps a zone.
WRITTEN_DATE = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z"


def is_real_date(text: str) -> Column:
    """Whether text is a date of the calendar as the sources write it."""
    return F.col(text).rlike(WRITTEN_DATE) & parse_ts(text).isNotNull()


def with_position(rows: DataFrame) -> DataFrame:
    """Rows read from Parquet with ``_at``, their place in the files: it tells copies apart and never changes."""
    return rows.withColumn("_at", F.struct("_metadata.file_path", "_metadata.row_index"))


def _later_copies(rows: DataFrame, key: str) -> DataFrame:
    """``_at`` of rows after the first with their key.

    Keys are counted before anything is joined, so only rows that share one are moved.
    """
    shared = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    copies = rows.select(key, "_at").join(shared, key)
    first = copies.groupBy(key).agg(F.min("_at").alias("_first"))
    return copies.join(first, key).where("_at > _first").select("_at", F.lit("repeated").alias("reason"))


def faults(rows: DataFrame, table: str, clean: dict[str, DataFrame]) -> DataFrame:
    """``_at`` and ``reasons`` of the rows to hold back; ``clean`` holds the tables that this one refers to."""
    found = [_later_copies(rows, KEYS[table])]
    wrong = {"bad_date": [F.col(c).isNotNull() & ~is_real_date(c) for c in DATES if c in rows.columns],
             "missing": [F.col(REQUIRED[table]).isNull()] if table in REQUIRED else []}
    for reason, signs in wrong.items():
        if signs:
            found.append(rows.where(reduce(Column.__or__, signs)).select("_at", F.lit(reason).alias("reason")))
    for child, column, parent, key in SOURCE_REFERENCES:
        if child == table:
            lost = check_relationships(rows.select(column, "_at"), column, clean[parent], key)
            found.append(lost.select("_at", F.lit("no_parent").alias("reason")))
    return reduce(DataFrame.unionByName, found).groupBy("_at").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


def split_table(rows: DataFrame, table: str, clean: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write one table's clean and quarantined rows and return both; the latter also hold their ``reasons``."""
    placed = with_position(rows)
    held = materialise(faults(placed, table, clean), os.path.join(folder, "faults", table))
    good = placed.join(held, "_at", "left_anti").select(rows.columns)
    bad = placed.join(held, "_at").select(*rows.columns, "reasons")
    return (materialise(good, os.path.join(folder, "clean", f"{table}.parquet")),
            materialise(bad, os.path.join(folder, "quarantine", f"{table}.parquet")))


def split_tables(tables: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Clean and quarantined rows of all tables, read from Parquet; those referred to come first.

    ``<folder>/clean`` is a complete folder of extracts for the layers above.
    """
    clean: dict[str, DataFrame] = {}
    bad: dict[str, DataFrame] = {}
    while len(clean) < len(tables):
        ready = [t for t in tables if t not in clean and all(parent in clean for child, _, parent, _ in SOURCE_REFERENCES if child == t)]
        with ThreadPoolExecutor(len(ready)) as pool:  # tables that don't refer to each other are split side by side
            done = list(pool.map(lambda t: split_table(tables[t], t, clean, folder), ready))
        for table, (good, held) in zip(ready, done, strict=True):
            clean[table], bad[table] = good, held
    return clean, bad


def quarantine_report(bad: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each key were held back, for each reason."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("record_id"), F.explode("reasons").alias("reason"))
        for table, rows in bad.items()]).groupBy("table_name", "record_id", "reason").agg(F.count("*").alias("row_count"))

"""Daily load of the source extracts into bronze tables.

Every extract is read with its declared schema (text stays text), stamped
with the load instant and its source system, and written as the next version
of a Parquet table, data and schema.  An empty extract writes nothing, so
yesterday's version stays the latest; a failing source is
reported and the others still load.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import ts_lit
from churnscope.session import publish
from churnscope.sources.extracts import CRM_FIELDS, read_crm_records, read_erp_pages, read_extract
from churnscope.sources.schemas import SOURCE_SYSTEM, TABLES

REPORT_SCHEMA = "source string, table_name string, row_count bigint, status string"


def stamp(df: DataFrame, table: str, loaded_at: dt.datetime) -> DataFrame:
    return df.withColumns({"_ingested_at": ts_lit(loaded_at),
                           "_source_system": F.lit(SOURCE_SYSTEM[table])})


def bronze_path(bronze_dir: str, table: str) -> str:
    """The folder of a bronze table's versions; ``read_extract`` reads the latest as format "published"."""
    return os.path.join(bronze_dir, f"{table}.parquet")


def load_table(spark: SparkSession, source_dir: str, bronze_dir: str, table: str,
               loaded_at: dt.datetime, fmt: str = "parquet") -> tuple:
    """Load one extract; returns its load-report row."""
    source = SOURCE_SYSTEM[table]
    try:
        df = read_extract(spark, source_dir, table, fmt)
        rows = df.count()
        if rows == 0:
            return (source, table, 0, "EMPTY")
        publish(stamp(df, table, loaded_at), bronze_path(bronze_dir, table))
        return (source, table, rows, "OK")
    except Exception as exc:  # one failing source must not stop the others
        return (source, table, None, f"FAILED: {type(exc).__name__}")


def ingest(spark: SparkSession, source_dir: str, bronze_dir: str,
           loaded_at: dt.datetime, tables: tuple[str, ...] = TABLES,
           fmt: str = "parquet") -> DataFrame:
    """Load every extract; one report row per table."""
    report = [load_table(spark, source_dir, bronze_dir, t, loaded_at, fmt) for t in tables]
    return spark.createDataFrame(report, REPORT_SCHEMA)


#: Tables that arrive as API responses.
API_TABLES = tuple(t for t in TABLES if t.startswith("erp_") or t in CRM_FIELDS)


def load_api_responses(spark: SparkSession, landing_dir: str, bronze_dir: str,
                       fields: dict[str, list[str]] | None = None,
                       where: dict[str, str | Column] | None = None) -> dict[str, DataFrame]:
    """Write the records of the responses in ``<landing_dir>/<table>`` as flat bronze tables.

    ``fields`` and ``where`` hold the columns and the filter wanted for an ERP
    table. Returns the tables as written.
    """
    fields, where = fields or {}, where or {}
    loaded = {}
    for table in API_TABLES:
        landed = os.path.join(landing_dir, table)
        if table in CRM_FIELDS:
            records = read_crm_records(spark, landed, table)
        else:
            records = read_erp_pages(spark, landed, table, fields.get(table), where.get(table))
        loaded[table] = publish(records, bronze_path(bronze_dir, table))
    return loaded

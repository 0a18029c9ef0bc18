"""The scheduled pipeline jobs: bronze load, source export, warehouse rebuild
with its quality checks, the table census and the app-activity stream.

Each takes ``(spark, source_dir)`` and writes under a fresh folder of the
cluster's shared checkpoint location; the library functions they call take
the output folders as arguments for production use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.operators import census, quality, quarantine
from churnscope.plans.warehouse import Warehouse, warehouse
from churnscope.session import ensure_utc, new_run_dir, publish, published_dir
from churnscope.sources import bronze, export
from churnscope.sources.extracts import read_extract
from churnscope.sources.schemas import TABLES
from churnscope.streaming import activity

# What each layer publishes: staging as views, silver and gold as tables.
LAYER_KIND = {"staging": "view", "silver": "table", "gold": "table"}


def bronze_ingestion(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = RunConfig()
    return bronze.ingest(spark, source_dir, new_run_dir(spark, "bronze"), cfg.run_ts)


def export_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return export.export_tables(spark, source_dir, new_run_dir(spark, "export"))


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.table_census({t: read_extract(spark, source_dir, t) for t in TABLES})


def checked_objects(wh: Warehouse) -> dict[str, DataFrame]:
    return {**wh.staging_views(), **wh.silver_tables(), **wh.gold_tables()}


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.run_checks(checked_objects(warehouse(spark, source_dir)),
                              quality.DECLARED_CHECKS)


def build_warehouse(wh: Warehouse, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish staging views, silver and gold tables (each replaced), then run
    the declared checks on what was published.  Returns (build report, checks)."""
    tables = wh.staging_views()
    report = [("staging", name, view) for name, view in tables.items()]
    for layer, names in (("silver", wh.SILVER), ("gold", wh.GOLD)):
        for name in names:
            tables[name] = publish(getattr(wh, name), os.path.join(out_dir, name))
            setattr(wh, name, tables[name])  # later tables read what is published
            report.append((layer, name, tables[name]))
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    counts = [out.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("object_name"),
        F.lit(LAYER_KIND[layer]).alias("kind"), F.col("row_count").cast("bigint").alias("row_count"))
        for layer, name, out in report]
    built = counts[0]
    for c in counts[1:]:
        built = built.unionByName(c)
    built = publish(built, os.path.join(out_dir, "build_report"))
    checks = publish(quality.run_checks(tables, quality.DECLARED_CHECKS),
                     os.path.join(out_dir, "quality_report"))
    return built, checks


def warehouse_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load bronze from the extracts, rebuild the warehouse from bronze, check it.

    Each table takes the place of the one published by the last build.
    """
    cfg = RunConfig()
    bronze_dir = new_run_dir(spark, "bronze")
    bronze.ingest(spark, source_dir, bronze_dir, cfg.run_ts)
    wh = Warehouse(spark, bronze_dir, cfg, fmt="published")
    built, _ = build_warehouse(
        wh, out_dir or os.path.join(published_dir(spark, source_dir), "warehouse"))
    return built


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep bad rows of the extracts from the layers above; returns what was held back, and why."""
    ensure_utc(spark)
    extracts = {t: read_extract(spark, source_dir, t) for t in TABLES}
    _, bad = quarantine.split_tables(extracts, new_run_dir(spark, "quarantine"))
    return quarantine.quarantine_report(bad)


def app_activity_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.app_activity(spark, source_dir, new_run_dir(spark, "app-activity"))

"""Bronze load, export, census, quality checks, warehouse rebuild and the
app-activity stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from churnscope.config import UTC
from churnscope.operators import quality
from churnscope.operators.sql import reference_sql
from churnscope.plans import pipeline
from churnscope.plans.warehouse import Warehouse
from churnscope.session import published
from churnscope.sources import bronze, export
from churnscope.sources.extracts import read_csv, read_extract, read_json
from churnscope.sources.schemas import SCHEMAS, SOURCE_SYSTEM, TABLES

from .compare import assert_same, duck
LOADED = dt.datetime(2026, 1, 12, 6, 0, tzinfo=UTC)


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_bronze_keeps_rows_and_stamps(spark, tables_dir, scratch):
    report = bronze.ingest(spark, tables_dir, scratch, LOADED)
    assert_same(report, reference_sql("bronze_ingestion"), duck(tables_dir))
    for t in TABLES:
        b = published(spark, bronze.bronze_path(scratch, t))
        src = read_extract(spark, tables_dir, t)
        _same_rows(b.drop("_ingested_at", "_source_system"), src)
        stamps = b.select("_ingested_at", "_source_system").distinct().collect()
        assert [(r[0].replace(tzinfo=None), r[1]) for r in stamps] == [
            (LOADED.replace(tzinfo=None), SOURCE_SYSTEM[t])]


def test_bronze_skips_empty_and_survives_a_failing_source(spark, sf001, scratch):
    first = os.path.join(scratch, "bronze")
    bronze.ingest(spark, sf001, first, LOADED)
    # A new landing where branches is empty and customer_notes is missing.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for t in TABLES:
        if t not in ("branches", "customer_notes"):
            shutil.copy(os.path.join(sf001, f"{t}.parquet"), landing)
    spark.createDataFrame([], SCHEMAS["branches"]).write.parquet(
        os.path.join(landing, "branches.parquet"))
    rows = {r["table_name"]: r for r in
            bronze.ingest(spark, landing, first, LOADED).collect()}
    assert rows["branches"]["status"] == "EMPTY"
    assert rows["customer_notes"]["status"].startswith("FAILED")
    assert all(rows[t]["status"] == "OK" for t in TABLES
               if t not in ("branches", "customer_notes"))
    kept = read_extract(spark, first, "branches", "published")
    assert kept.count() == read_extract(spark, sf001, "branches").count()


def test_export_round_trips(spark, tables_dir, scratch):
    report = {(r["table_name"], r["format"]): r for r in
              export.export_tables(spark, tables_dir, scratch).collect()}
    for t in TABLES:
        src = read_extract(spark, tables_dir, t)
        n = src.count()
        if n == 0:
            assert (t, "csv") not in report
            continue
        assert report[(t, "csv")]["column_list"] == ",".join(sorted(src.columns))
        assert report[(t, "json")]["column_list"] == ",".join(src.columns)
        assert report[(t, "csv")]["row_count"] == n
        _same_rows(read_csv(spark, os.path.join(scratch, "csv", t), SCHEMAS[t],
                            export.NULL_TEXT), src)
        _same_rows(read_json(spark, os.path.join(scratch, "json", t), SCHEMAS[t]), src)


def test_export_keeps_awkward_text(spark, scratch):
    # Made-up note text for the test: commas, doubled quotes, line breaks, nulls.
    texts = ['plain', 'a, b', 'she said "call me"', 'line one\nline two', '', None,
             '"quoted, all"\r\nand more']
    rows = [(f"N{i}", None, "BR001", "2025-01-01", "call", t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMAS["customer_notes"])
    export.write_csv(df, os.path.join(scratch, "c"))
    export.write_json(df, os.path.join(scratch, "j"))
    back = read_csv(spark, os.path.join(scratch, "c"), SCHEMAS["customer_notes"], export.NULL_TEXT)
    got = {r["note_id"]: r["note_text"] for r in back.collect()}
    want = {r[0]: r[5] for r in rows}
    assert got == want
    line = spark.read.text(os.path.join(scratch, "j")).first()[0]
    assert "customer_email" in json.loads(line)


def test_table_census(spark, tables_dir):
    rows = {r["table_name"]: r for r in pipeline.table_census(spark, tables_dir).collect()}
    assert set(rows) == set(TABLES)
    for t in TABLES:
        src = read_extract(spark, tables_dir, t)
        r = rows[t]
        assert r["row_count"] == src.count()
        assert r["column_count"] == len(src.columns)
        preview = json.loads(r["preview"])
        assert len(preview) == min(5, r["row_count"])


def test_quality_report_counts_failures(spark, tables_dir):
    wh = Warehouse(spark, tables_dir)
    report = pipeline.quality.run_checks(pipeline.checked_objects(wh), quality.DECLARED_CHECKS)
    rows = report.collect()
    assert len(rows) == 43
    objects = pipeline.checked_objects(wh)
    for r in rows:
        df = objects[r["object_name"]]
        if r["check_name"] == "not_null":
            want = df.where(F.col(r["column_name"]).isNull()).count()
        else:
            want = (df.where(F.col(r["column_name"]).isNotNull()).groupBy(r["column_name"])
                    .count().where("count > 1").count())
        assert r["failures"] == want
        sev = "warn" if (r["object_name"], r["column_name"]) == (
            "fct_transactions", "unified_customer_id") else "error"
        assert r["status"] == ("pass" if want == 0 else sev)


def test_warehouse_build_publishes_every_object(spark, sf001, scratch):
    wh = Warehouse(spark, sf001)
    built, checks = pipeline.build_warehouse(wh, scratch)
    rows = {r["object_name"]: r for r in built.collect()}
    assert len(rows) == 22
    assert sum(r["layer"] == "staging" for r in rows.values()) == 11
    con = duck(sf001)
    for name in ["dim_customer_unified", "customer_identity_bridge", "fct_transactions",
                 "customer_360", "customer_features", "high_risk_customers"]:
        n = con.sql(f"SELECT count(*) FROM ({reference_sql(name)})").fetchall()[0][0]
        assert rows[name]["row_count"] == n
    assert checks.count() == 43

"""Bad rows are held back with their reasons; nothing is lost or held back twice."""

from __future__ import annotations

import os
from collections import Counter

from churnscope.operators import quarantine
from churnscope.operators.sql import reference_sql
from churnscope.plans import pipeline
from churnscope.sources.extracts import read_extract
from churnscope.sources.schemas import SCHEMAS, TABLES

from .compare import assert_same, duck


def split(spark, source_dir, folder):
    return quarantine.split_tables({t: read_extract(spark, source_dir, t) for t in TABLES}, folder)


def test_report_equals_reference(spark, sf001):
    assert_same(pipeline.quarantine_bad_rows(spark, sf001), reference_sql("quarantine_bad_rows"), duck(sf001))


def test_clean_and_held_back_rows_are_the_input(spark, sf0001, scratch):
    clean, bad = split(spark, sf0001, scratch)
    for t in TABLES:
        source = read_extract(spark, sf0001, t)
        assert clean[t].schema.names == source.schema.names
        both = clean[t].unionByName(bad[t].drop("reasons"))
        assert Counter(map(tuple, both.collect())) == Counter(map(tuple, source.collect())), t
    assert sum(b.count() for b in bad.values()) > 0
    assert pipeline.quarantine_bad_rows(spark, os.path.join(scratch, "clean")).count() == 0


def test_every_reason_on_made_up_rows(spark, scratch):
    # rows made up for the test; columns not named are null
    day = "2025-01-31"
    rows = {
        "erp_territories": [{"name": "North"}, {"name": "South", "creation": "2025-02-30"}],
        "erp_customers": [{"name": "c1", "territory": "North"}, {"name": "c2", "territory": "South"}, {"name": "c3"}],
        "erp_invoices": [{"name": "i1", "customer": "c1", "posting_date": day}, {"name": "i1", "customer": "c1", "posting_date": day},
                         {"name": "i1", "customer": "c1", "posting_date": day}, {"name": "i2", "customer": "c2", "posting_date": ""},
                         {"name": "i3", "posting_date": "31/01/2025"}, {"name": "i4", "customer": "c3", "posting_date": f"{day} 24:10:00"}],
        "crm_contacts": [{"sf_contact_id": "k", "created_date": f"{day}T10:00:00.000+0000"}],
        "crm_cases": [{"sf_case_id": "a", "sf_contact_id": "k"}, {"sf_case_id": "b", "sf_contact_id": "K"}, {"sf_case_id": "d"}],
        "customer_notes": [{"note_id": "n", "note_date": f"{day} "}],
    }
    source = os.path.join(scratch, "source")
    for t in TABLES:
        made = [tuple(r.get(c) for c in SCHEMAS[t].names) for r in rows.get(t, [])]
        spark.createDataFrame(made, SCHEMAS[t]).repartition(2).write.parquet(os.path.join(source, f"{t}.parquet"))
    _, bad = split(spark, source, os.path.join(scratch, "out"))
    assert {tuple(r) for r in quarantine.quarantine_report(bad).collect()} == {
        ("erp_territories", "South", "bad_date", 1), ("erp_customers", "c2", "no_parent", 1), ("erp_invoices", "i1", "repeated", 2),
        ("erp_invoices", "i2", "no_parent", 1), ("erp_invoices", "i2", "bad_date", 1), ("erp_invoices", "i3", "missing", 1),
        ("erp_invoices", "i3", "bad_date", 1), ("erp_invoices", "i4", "bad_date", 1), ("crm_cases", "b", "no_parent", 1),
        ("customer_notes", "n", "missing", 1), ("customer_notes", "n", "bad_date", 1)}

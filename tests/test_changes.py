"""Incremental loads of a small table that grows and changes."""

from __future__ import annotations

import os

from churnscope.config import RunConfig
from churnscope.session import published
from churnscope.sources.bronze import bronze_path
from churnscope.sources.changes import load_changes, progress
from churnscope.sources.schemas import SCHEMAS


def test_loads_add_and_replace_by_key(spark, scratch):
    def load(day: str, *rows):
        source = os.path.join(scratch, day)
        full = [(name, code, None, None, None, None, "2026-01-01 00:00:00", changed) for name, code, changed in rows]
        spark.createDataFrame(full, SCHEMAS["erp_items"]).write.parquet(os.path.join(source, "erp_items.parquet"))
        report = load_changes(spark, source, bronze, RunConfig().run_ts, ("erp_items",)).first()
        table = published(spark, bronze_path(bronze, "erp_items")).select("name", "item_code").collect()
        return tuple(report)[1:], sorted(map(tuple, table))

    bronze = os.path.join(scratch, "bronze")
    assert load("1", ("a", "1", "2026-01-02 00:00:00"), ("b", "1", "2026-01-03 00:00:00"), ("b", "1", "2026-01-03 00:00:00")) == ((0, 0, 2, 2), [("a", "1"), ("b", "1")])
    # the row "a" differs but says it is old, so it isn't read; "c" has no time of change that parses
    assert load("2", ("a", "x", "2026-01-02 00:00:00"), ("b", "2", "2026-01-04 00:00:00"), ("c", "1", "soon"), (None, "1", None)) == ((1, 1, 1, 3), [("a", "1"), ("b", "2"), ("c", "1")])
    # of two versions of a key the later one counts; nothing is ever removed
    assert load("3", ("d", "2", "2026-01-06 00:00:00"), ("d", "1", "2026-01-05 00:00:00")) == ((3, 0, 1, 4), [("a", "1"), ("b", "2"), ("c", "1"), ("d", "2")])
    assert load("4")[0] == (4, 0, 0, 4)
    assert progress(spark, bronze) == {"erp_items": 1_767_657_600_000_000}

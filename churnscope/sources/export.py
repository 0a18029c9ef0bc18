"""Export of the source tables as CSV and JSON records.

CSV folders carry a header and the columns in ascending name order; quotes
are doubled (RFC 4180), fields with commas, quotes or line breaks are
quoted and surrounding spaces are kept, so text reads back unchanged with
``read_csv``.  Like any plain CSV, a null and an empty text both read back as
null; the JSON records keep the two apart.  JSON records keep
every column, nulls included.  Empty tables are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.extracts import read_extract
from churnscope.sources.schemas import TABLES

#: Stands for null in CSV files, so that empty text stays apart from it.
NULL_TEXT = "\u0001"

REPORT_SCHEMA = "table_name string, format string, row_count bigint, column_list string"


def write_csv(df: DataFrame, path: str) -> list[str]:
    cols = sorted(df.columns)
    (df.select(*cols).write.option("header", True)
     .option("escape", '"').option("quote", '"').option("nullValue", NULL_TEXT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return cols


def write_json(df: DataFrame, path: str) -> list[str]:
    df.write.option("ignoreNullFields", False).json(path)
    return list(df.columns)


def export_tables(spark: SparkSession, source_dir: str, out_dir: str,
                  tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Write ``<out_dir>/csv/<table>`` and ``<out_dir>/json/<table>`` per table."""
    report = []
    for t in tables:
        df = read_extract(spark, source_dir, t)
        rows = df.count()
        if rows == 0:
            continue
        for fmt, writer in (("csv", write_csv), ("json", write_json)):
            cols = writer(df, os.path.join(out_dir, fmt, t))
            report.append((t, fmt, rows, ",".join(cols)))
    return spark.createDataFrame(report, REPORT_SCHEMA)

"""A census of the source tables: rows, columns and a short preview each, and a profile of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import attach_row

PREVIEW_ROWS = 5


def census_row(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, row_count, column_count, preview (JSON of <= 5 rows).

    The count is a full scan; the preview reads only the first rows found.
    """
    count = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    preview = df.limit(PREVIEW_ROWS).agg(
        F.to_json(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
        .alias("preview"))
    return attach_row(count, preview).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.coalesce("preview", F.lit("[]")).alias("preview"))


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [census_row(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its rows, and how many values are not null and how many differ."""
    parts = []
    for name, df in tables.items():
        counts = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                           F.count(F.lit(1)).alias("row_count"), F.count(F.col(f"`{c}`")).alias("non_null"),
                           F.count_distinct(F.col(f"`{c}`")).alias("distinct_values")) for c in df.columns]
        parts.append(df.agg(F.array(*counts).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)

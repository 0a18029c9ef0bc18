"""Join-key helpers for skewed inputs.

A left join on a key that is often null sends every null row to one shuffle
partition.  ``spread_key`` replaces a null key with the row's own id and marks
it, so those rows spread over all partitions and still never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_key(df: DataFrame, key: str | Column, row_id: str | Column,
               name: str = "_jk") -> DataFrame:
    """Adds ``name`` (the key, else the row id) and ``name + '_miss'``."""
    k = F.col(key) if isinstance(key, str) else key
    r = F.col(row_id) if isinstance(row_id, str) else row_id
    return df.withColumns({name: F.coalesce(k, r), name + "_miss": k.isNull()})


def exact_key(df: DataFrame, key: str | Column, name: str = "_jk") -> DataFrame:
    """The matching side of ``spread_key``: only non-null keys, never marked.

    It grows with the customers, so it is joined in the tasks: Spark judges
    tables by their compressed size and would send large ones through the driver.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.where(k.isNotNull()).withColumns({name: k, name + "_miss": F.lit(False)}).hint("merge")


def winner(df: DataFrame, key: str, order: str, payload: list[str]) -> DataFrame:
    """One row per ``key``: the row with the lowest ``order`` value.

    Computed as ``min(struct(order, ...))``, an aggregate with a map-side
    partial step, so a key shared by a third of the rows is reduced inside
    each task before the shuffle instead of landing whole in one task.
    """
    packed = F.min(F.struct(F.col(order).alias(order),
                            *[F.col(c).alias(c) for c in payload])).alias("_w")
    return df.groupBy(key).agg(packed).select(key, "_w.*")

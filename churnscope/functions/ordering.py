"""Ranks and running totals over a global order without a one-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task.  Here the rows are range-partitioned on the order instead: each range
bucket is numbered on its own, and the per-bucket row counts (a table of
groups x buckets rows, bounded by the bucket count) give every bucket its
offset.  Ranks and running sums come out exact, spread over all tasks.

Range boundaries are sampled whenever Spark plans the shuffle, so the rows are
written once with their bucket: the counts and the ranks then read the same
buckets, whatever columns each needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import materialise, new_run_dir


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), 1)


def _ranged(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The rows range-partitioned on ``order``, each with its ``_bucket``, read back from a table."""
    rows = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id())
    return materialise(rows, new_run_dir(df.sparkSession, "ranges"))


def ordered_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                 name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based row number within ``by`` in ``order``.

    ``order`` must be a total order within each group (end it with a key).
    """
    n = _buckets(df, buckets)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    by_cols = [F.col(c) for c in by]
    ranged = _ranged(df, n, [*by_cols, *order_cols])
    sizes = ranged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # groups x buckets rows at most, so one window over it is cheap.
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), [*by, "_bucket"])
            .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_off"))


def running_totals(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str],
                   prefix: str = "cum_", buckets: int | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``sums``: the inclusive running sum in
    ``order`` (which must be a total order, e.g. over distinct values), within ``by``."""
    n = _buckets(df, buckets)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _ranged(df, n, [*[F.col(c) for c in by], *order_cols])
    totals = ranged.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    within = Window.partitionBy(*by, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), [*by, "_bucket"])
    for c in sums:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in sums])

"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import materialise, new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, loops and nulls don't matter. Each pass ties every id to the
    smallest of its neighbours, from above and then from below, until all hang
    on the smallest id of their component. Passes grow with the logarithm of
    the longest chain, and each is written to the shared checkpoint folder.
    """
    folder = new_run_dir(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    for step in count():
        edges = materialise(edges, os.path.join(folder, str(step)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
        edges = _tie_lower(_tie_upper(edges))


def _tie_upper(edges: DataFrame) -> DataFrame:
    """Tie each id's larger neighbours to the smallest of the id and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    return (edges.withColumnRenamed("a", "upper").withColumnRenamed("b", "a")
            .join(lowest, "a", "left")
            .select(F.col("upper").alias("a"), F.coalesce("lowest", "a").alias("b")).distinct())


def _tie_lower(edges: DataFrame) -> DataFrame:
    """Tie each id and its smaller neighbours to the smallest of those."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    tied = edges.join(lowest, "a").where("b > lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return lowest.select("a", F.col("lowest").alias("b")).union(tied).distinct()

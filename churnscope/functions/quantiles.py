"""Exact quantiles computed as distributed order statistics.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory at the final step.  Here the values are stacked into (group, value)
rows and counted per distinct value first, so a value that most rows share is
one row.  Running counts over the distinct values (range-partitioned, no
single-task sort) then say which value holds each position, and only the two
around each wanted one are kept.  Positions follow the usual linear
interpolation: p = (n - 1) q, value = v[floor p] + frac(p) (v[ceil p] - v[floor p]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.ordering import running_totals


def stack_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 name: str = "feature") -> DataFrame:
    """Long form (by..., feature, value) of the non-null values of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return (df.select(*by, F.inline(pairs))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def exact_quantiles(long: DataFrame, groups: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """(groups..., q, value, n) for each group of ``long`` (a ``value`` column)."""
    groups = list(groups)
    counted = running_totals(long.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("_c")),
                             ["value"], ["_c"], prefix="_to", by=groups)
    counts = counted.groupBy(*groups).agg(F.sum("_c").alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    pos = (F.col("n") - 1) * F.col("q")
    targets = (counts.select(*groups, "n", F.explode(qarr).alias("q"))
               .withColumns({"_lo": F.floor(pos).cast("bigint") + 1,
                             "_hi": F.ceil(pos).cast("bigint") + 1,
                             "_frac": pos - F.floor(pos)}))
    need = (targets.select(*groups, F.col("_lo").alias("_r"))
            .unionByName(targets.select(*groups, F.col("_hi").alias("_r"))).distinct())
    holds = (F.col("_to_c") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_to_c"))
    # A row for each group and wanted position: groups are model inputs.
    vals = counted.join(F.broadcast(need), groups).where(holds).select(*groups, "_r", "value")
    lo = vals.withColumnsRenamed({"_r": "_lo", "value": "_vlo"})
    hi = vals.withColumnsRenamed({"_r": "_hi", "value": "_vhi"})
    out = targets.join(lo, [*groups, "_lo"]).join(hi, [*groups, "_hi"])
    return out.select(*groups, "q",
                      (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
                      .alias("value"), "n")


def quantile_columns(long: DataFrame, groups: Sequence[str],
                     named: dict[str, float]) -> DataFrame:
    """One row per group with a column per named quantile (e.g. {'p25': 0.25})."""
    q = exact_quantiles(long, groups, list(named.values()))
    aggs = [F.max(F.when(F.col("q") == float(v), F.col("value"))).alias(k)
            for k, v in named.items()]
    return q.groupBy(*groups).agg(*aggs)

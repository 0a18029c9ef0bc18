"""Profiling tables: the numbers behind distribution charts and data checks.

Statistics over many columns are computed on a stacked (feature, value) form
so one aggregate covers every column, and exact quantiles use the
distributed order statistics of ``functions.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import attach_row
from churnscope.functions.ordering import running_totals
from churnscope.functions.quantiles import exact_quantiles, quantile_columns, stack_values

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.FloatType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and not isinstance(f.dataType, T.BooleanType)]


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or numeric_columns(df)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _o int")
    long = stack_values(df, cols, name="column_name")
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = quantile_columns(long, ["column_name"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return (names.join(basic, "column_name", "left").join(q, "column_name", "left")
            .orderBy("_o").select(
                "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                "mean", "std", "min", "p25", "p50", "p75", "max"))


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and percentage per column that has nulls, most first."""
    n = F.count(F.lit(1))
    counts = df.agg(n.alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count"))
                      for c in df.columns])
    return (counts.select("_rows", F.inline(pairs)).where(F.col("null_count") > 0)
            .select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                    (F.col("null_count") * 100.0 / F.col("_rows")).alias("null_pct"))
            .orderBy(F.desc("null_count"), "column_name"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and share per exact value (null is a value) of each column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in cols])
    counts = (df.select(F.inline(pairs)).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return attach_row(counts, total).select(
        "column_name", "value", "rows",
        (F.col("rows") / F.col("_total")).alias("share")).orderBy("column_name", F.desc("rows"))


def histogram(df: DataFrame, cols: list[str], bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bins between each column's min and max, last bin closed;
    every bin is listed, empty ones with count 0.

    With ``by``, one histogram for each of its values (a column of few
    values, such as a label), all over the same bins.
    """
    groups = [by] if by else []
    long = stack_values(df, cols, groups)
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    # One row per feature: bounded by the number of columns.
    binned = long.join(F.broadcast(ranges), "feature").select(
        "feature", *groups,
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.lit(bins - 1),
                    F.floor((F.col("value") - F.col("lo")) / w).cast("int"))).alias("bin"))
    counts = binned.groupBy("feature", *groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    if by:
        values = df.where(F.col(by).isNotNull()).agg(F.collect_set(by).alias("_values"))
        grid = attach_row(grid, values).withColumn(by, F.explode("_values"))
    return (grid.join(counts, ["feature", *groups, "bin"], "left").select(
        "feature", *groups, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * w).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("feature", *groups, "bin"))


def _comoment_partials(cols: list[str]):
    """Per-partition pairwise co-moments (pairwise-complete rows) as long rows."""
    import numpy as np
    import pandas as pd

    k = len(cols)

    def run(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            sa += xz.T @ mf          # [a, b]: sum of a over rows where b is present too
            saa += (xz * xz).T @ mf
            sab += xz.T @ xz
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"),
                            "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(),
                            "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel()})

    return run


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present.

    Each task folds its rows into k x k co-moment matrices with NumPy and
    emits k^2 numbers; Spark sums those per pair.  The input is read once and
    the shuffle carries k^2 rows per task, whatever the number of rows.
    Zero variance, or fewer than two rows, gives null.
    """
    cols = cols or numeric_columns(df)
    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    sums = (x.mapInPandas(_comoment_partials(cols), schema)
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                     ("n", "sa", "sb", "saa", "sbb", "sab")]))
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    va = F.col("saa") - sa * sa / n
    vb = F.col("sbb") - sb * sb / n
    cov = F.col("sab") - sa * sb / n
    ok = (n >= 2) & (va > F.lit(1e-12) * F.greatest(F.lit(1.0), F.col("saa"))) \
        & (vb > F.lit(1e-12) * F.greatest(F.lit(1.0), F.col("sbb")))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(
        F.element_at(names, F.col("i") + 1).alias("feature_a"),
        F.element_at(names, F.col("j") + 1).alias("feature_b"),
        F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
        .alias("correlation"),
        n.cast("bigint").alias("n"))


def target_correlation(df: DataFrame, label: str, cols: list[str] | None = None,
                       n: int = 15) -> DataFrame:
    cols = [c for c in (cols or numeric_columns(df)) if c != label]
    corr = correlation_matrix(df, [label, *cols]).where(
        (F.col("feature_a") == label) & (F.col("feature_b") != label)
        & F.col("correlation").isNotNull())
    top = corr.orderBy(F.desc("correlation"), "feature_b").limit(n)
    w = Window.orderBy(F.desc("correlation"), "feature_b")  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("feature_b").alias("feature"), "correlation").orderBy("rank")


def box_stats(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Quartiles, 1.5 x IQR fences, whiskers and outlier counts per group."""
    long = stack_values(df, cols, by=[by])
    q = quantile_columns(long, [by, "feature"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, "feature", "q1", "median", "q3", iqr.alias("iqr"),
                      (F.col("q1") - iqr * 1.5).alias("_lo"), (F.col("q3") + iqr * 1.5).alias("_hi"))
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    # Fences: one row per (group, feature), a bounded table.
    agg = long.join(F.broadcast(fences.select(by, "feature", "_lo", "_hi")), [by, "feature"]) \
        .groupBy(by, "feature").agg(
            F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
            F.count_if(~inside).alias("outliers"))
    return fences.join(agg, [by, "feature"]).select(
        "feature", F.col(by).cast("int").alias("label"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope x over rows with both present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    s = df.agg(F.count_if(both).alias("n"), F.regr_slope(ys, xs).alias("slope"),
               F.regr_intercept(ys, xs).alias("intercept"), F.var_pop(xs).alias("_vx"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return s.select(F.col("n").cast("bigint").alias("n"),
                    F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"))


def ecdf(df: DataFrame, col: str) -> DataFrame:
    """Share of rows at or below each distinct non-null value."""
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(col))
    counts = vals.groupBy(F.col(col).alias(col)).agg(F.count(F.lit(1)).alias("rows_at_value"))
    cum = running_totals(counts, [col], ["rows_at_value"])
    total = vals.agg(F.count(F.lit(1)).alias("_total"))
    return attach_row(cum, total).select(
        col, "rows_at_value", F.col("cum_rows_at_value").cast("bigint").alias("cumulative_rows"),
        (F.col("cum_rows_at_value") / F.col("_total")).alias("cumulative_share")).orderBy(col)


def approx_quantiles(long: DataFrame, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """percentile_approx per feature of a stacked (feature, value) frame: one
    pass with a bounded sketch per feature, for monitoring at large scale."""
    arr = F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy)
    pq = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), arr.alias("value"))
    return (long.groupBy("feature").agg(pq.alias("_z"))
            .select("feature", F.inline("_z")).select("feature", "q", "value"))


def exact_quantile_table(long: DataFrame, qs: list[float]) -> DataFrame:
    return exact_quantiles(long, ["feature"], qs).select("feature", "q", "value")

"""Global ranks and running sums against plain windows, on rows enough to be sampled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.functions.ordering import ordered_rank, running_totals
from churnscope.functions.quantiles import exact_quantiles
from churnscope.ml.metrics import binary_metrics


def rows(spark, n=60_000):
    return (spark.range(n, numPartitions=7)
            .select("id", (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"),
                    F.concat(F.lit("payload "), "id").alias("payload"), (F.col("id") % 5).alias("v")))


def test_ranks_equal_a_plain_window_with_other_columns_carried(spark):
    out = ordered_rank(rows(spark), ["g"], ["h"], buckets=8)
    plain = F.row_number().over(Window.partitionBy("g").orderBy("h"))
    assert out.count() == 60_000
    assert out.withColumn("plain", plain).where("rank != plain or payload is null").count() == 0


def test_running_sums_equal_a_plain_window(spark):
    out = running_totals(rows(spark), ["h"], ["v"], buckets=8)
    plain = F.sum("v").over(Window.orderBy("h"))
    assert out.withColumn("plain", plain).where("cum_v = plain").count() == 60_000


def test_quantiles_are_exact_where_one_value_is_most_of_a_column(spark):
    long = rows(spark).select(F.concat(F.lit("f"), "g").alias("feature"), F.when(F.col("id") % 10 == 0, F.col("h") % 1000).otherwise(0).cast("double").alias("value"))
    got = {(r.feature, r.q): (r.value, r.n) for r in exact_quantiles(long, ["feature"], [0.02, 0.5, 0.97, 1.0]).collect()}
    for q in (0.02, 0.5, 0.97, 1.0):
        for r in long.groupBy("feature").agg(F.percentile("value", q).alias("p"), F.count("*").alias("n")).collect():
            assert abs(got[r.feature, q][0] - r.p) < 1e-9 and got[r.feature, q][1] == r.n


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(8)
    label = (rng.random(50_000) < 0.3).astype(int)
    score = rng.normal(size=50_000) + label
    ranks = np.empty(50_000)
    ranks[np.argsort(score)] = np.arange(1, 50_001)
    ones = label.sum()
    auc = (ranks[label == 1].sum() - ones * (ones + 1) / 2) / (ones * (50_000 - ones))
    table = spark.createDataFrame(list(zip(label.tolist(), (1 / (1 + np.exp(-score))).tolist(), strict=True)), "churn_label int, probability double")
    got = binary_metrics(table.repartition(6)).first().asDict()
    assert abs(next(v for k, v in got.items() if "auc" in k) - auc) < 1e-4

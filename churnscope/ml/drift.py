"""How far the customers have moved from those a model was trained on, and how
well its probabilities agree with what was observed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import attach_row
from churnscope.functions.ordering import running_totals

#: A bin without rows counts as this share, so that the index stays finite.
LEAST_SHARE = 0.0001


def stability_index(trained: DataFrame, today: DataFrame, bins: int = 10) -> DataFrame:
    """The population stability index of each feature, from (feature, value) rows.

    The cuts between bins are the training quantiles; equal ones are one cut.
    The index is 0 for equal distributions and never negative.
    """
    counts = (trained.withColumn("_old", F.lit(1)).unionByName(today.withColumn("_old", F.lit(0)))
              .groupBy("feature", "value")
              .agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new")))
    counted = running_totals(counts, ["value"], ["old"], prefix="to_", by=["feature"])
    totals = counts.groupBy("feature").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    counted = counted.join(F.broadcast(totals), "feature")  # a row for each feature

    def reached(rows):
        """How many of the wanted quantiles lie at or below so many training rows."""
        return F.least(F.lit(bins - 1), F.floor(rows * bins / F.col("all_old")))

    # A value is a cut if a quantile is reached there that was not reached before it.
    # Values up to a cut, itself included, share the number of quantiles reached before them.
    before = F.col("to_old") - F.col("old")
    binned = counted.groupBy("feature", reached(before).alias("_bin")).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"),
        F.first("all_old").alias("all_old"), F.first("all_new").alias("all_new"),
        F.max((reached(F.col("to_old")) > reached(before)).cast("int")).alias("_cut"))
    e = F.greatest(F.col("old") / F.col("all_old"), F.lit(LEAST_SHARE))
    a = F.greatest(F.coalesce(F.try_divide("new", "all_new"), F.lit(0.0)), F.lit(LEAST_SHARE))
    # The bin above the last cut may hold no rows at all: both shares are then equal.
    return binned.groupBy("feature").agg(
        (F.sum("_cut") + 1).cast("int").alias("bins"),
        F.sum((a - e) * F.ln(a / e)).alias("psi"))


def calibration(scored: DataFrame, score: str = "probability", label: str = "churn_label") -> DataFrame:
    """Per tenth of the customers by score: the mean score against the share with label 1.

    Customers with equal scores share a tenth. Rows without score or label are left out.
    """
    known = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = known.groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("churned"))
    ranked = attach_row(running_totals(counts, ["score"], ["n"], prefix="to_"),
                        known.agg(F.count(F.lit(1)).alias("_all")))
    tenth = 1 + F.floor((F.col("to_n") - F.col("n")) * 10 / F.col("_all"))
    return (ranked.groupBy(tenth.cast("int").alias("decile"))
            .agg(F.sum("n").alias("customers"),
                 (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_probability"),
                 F.sum("churned").alias("churned"))
            .withColumn("churn_share", F.col("churned") / F.col("customers")))

"""Evaluation of scored rows: one label column and one score column.

Everything reduces to counts per distinct score, so the work is one
aggregate plus a running sum over distinct scores (``running_totals``), never
a sort of all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.ordering import running_totals


def _pred(score: str, threshold: float) -> Column:
    return F.when(F.col(score) > threshold, 1).otherwise(0)


def score_counts(scored: DataFrame, label: str = "churn_label",
                 score: str = "probability") -> DataFrame:
    """Per distinct score: positives and negatives."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def confusion_cells(scored: DataFrame, label: str = "churn_label",
                    score: str = "probability", threshold: float = 0.5) -> DataFrame:
    p, y = _pred(score, threshold), F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y != 1) & (p == 0)).alias("tn"))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), F.when(b > 0, b)), F.lit(0.0))


def binary_metrics(scored: DataFrame, label: str = "churn_label",
                   score: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 (class 1) and tie-aware ROC-AUC in one row.

    All of them come from the counts per distinct score with a running count
    of negatives: AUC = sum(pos x (negatives below + half the tied ones)) / (P x N).
    """
    counts = running_totals(score_counts(scored, label, score), ["score"], ["neg"])
    above = F.col("score") > threshold
    pos, neg = F.col("pos"), F.col("neg")
    cells = counts.agg(
        F.sum(pos + neg).alias("rows"),
        F.sum(F.when(above, pos).otherwise(0)).alias("tp"),
        F.sum(F.when(above, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, pos).otherwise(0)).alias("fn"),
        F.sum(F.when(~above, neg).otherwise(0)).alias("tn"),
        F.try_divide(F.sum(pos * (F.col("cum_neg") - neg * 0.5)),
                     F.when((F.sum(pos) > 0) & (F.sum(neg) > 0),
                            F.sum(pos) * F.sum(neg))).alias("roc_auc"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = cells.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        _ratio(tp + tn, F.col("rows")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        F.col("roc_auc").cast("double").alias("roc_auc"))
    out = out.withColumn("f1", _ratio(F.col("precision") * F.col("recall") * 2,
                                      F.col("precision") + F.col("recall")))
    return out.select("rows", "accuracy", "precision", "recall", "f1", "roc_auc")


def classification_report(scored: DataFrame, label: str = "churn_label",
                          score: str = "probability", threshold: float = 0.5) -> DataFrame:
    c = confusion_cells(scored, label, score, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def cls(name: str, correct: Column, predicted: Column, actual: Column) -> Column:
        p = _ratio(correct, predicted)
        r = _ratio(correct, actual)
        f1 = _ratio(p * r * 2, p + r)
        return F.struct(F.lit(name).alias("class_label"), p.alias("precision"),
                        r.alias("recall"), f1.alias("f1"), actual.cast("bigint").alias("support"))

    per = c.select(F.array(cls("0", tn, tn + fn, tn + fp),
                           cls("1", tp, tp + fp, tp + fn)).alias("a"), "rows")
    rows = per.select(F.col("a")[0].alias("c0"), F.col("a")[1].alias("c1"), "rows")

    def avg(name: str, w0: Column, w1: Column) -> Column:
        return F.struct(F.lit(name).alias("class_label"),
                        *[(F.col(f"c0.{m}") * w0 + F.col(f"c1.{m}") * w1).alias(m)
                          for m in ("precision", "recall", "f1")],
                        F.col("rows").cast("bigint").alias("support"))

    n = F.col("rows").cast("double")
    w0 = F.coalesce(F.try_divide(F.col("c0.support").cast("double"), F.when(n > 0, n)), F.lit(0.0))
    w1 = F.coalesce(F.try_divide(F.col("c1.support").cast("double"), F.when(n > 0, n)), F.lit(0.0))
    return rows.select(F.inline(F.array(
        F.col("c0"), F.col("c1"), avg("macro avg", F.lit(0.5), F.lit(0.5)),
        avg("weighted avg", w0, w1))))


def confusion_matrix(scored: DataFrame, label: str = "churn_label",
                     score: str = "probability", threshold: float = 0.5) -> DataFrame:
    c = confusion_cells(scored, label, score, threshold)

    def cell(a: int, p: int, n: str, row_total: Column) -> Column:
        return F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                        F.col(n).cast("bigint").alias("count"),
                        F.try_divide(F.col(n).cast("double"), F.when(row_total > 0, row_total))
                        .alias("share_of_actual"))

    neg = F.col("tn") + F.col("fp")
    pos = F.col("tp") + F.col("fn")
    return c.select(F.inline(F.array(cell(0, 0, "tn", neg), cell(0, 1, "fp", neg),
                                     cell(1, 0, "fn", pos), cell(1, 1, "tp", pos))))


def _descending_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    counts = score_counts(scored, label, score)
    return running_totals(counts, [F.col("score").desc()], ["pos", "neg"])


def _class_totals(scored: DataFrame, label: str) -> tuple[int, int]:
    # Two counts: a one-row aggregate brought to the driver.
    r = scored.agg(F.count_if(F.col(label) == 1).alias("P"),
                   F.count_if(F.col(label) != 1).alias("N")).first()
    return int(r["P"] or 0), int(r["N"] or 0)


def _rate(c: str, total: int) -> Column:
    return F.col(c) / F.lit(float(total)) if total > 0 else F.lit(None).cast("double")


def roc_curve(scored: DataFrame, label: str = "churn_label",
              score: str = "probability") -> DataFrame:
    """Per distinct score t: FPR and TPR of 'score >= t'."""
    P, N = _class_totals(scored, label)
    c = _descending_counts(scored, label, score)
    return c.select(F.col("score").alias("threshold"),
                    _rate("cum_neg", N).alias("fpr"), _rate("cum_pos", P).alias("tpr"))


def roc_curves(scored: DataFrame, by: str, label: str = "churn_label",
               score: str = "probability") -> DataFrame:
    """The ROC curve of each value of ``by``, such as a model's name, in one pass."""
    counts = scored.groupBy(by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    running = running_totals(counts, [F.col("score").desc()], ["pos", "neg"], by=[by])
    totals = scored.groupBy(by).agg(F.count_if(F.col(label) == 1).alias("P"),
                                    F.count_if(F.col(label) != 1).alias("N"))  # a row per curve
    rate = {"fpr": F.try_divide("cum_neg", "N"), "tpr": F.try_divide("cum_pos", "P")}
    return running.join(F.broadcast(totals), by).select(
        by, F.col("score").alias("threshold"), *[v.cast("double").alias(k) for k, v in rate.items()])


def pr_curve(scored: DataFrame, label: str = "churn_label",
             score: str = "probability") -> DataFrame:
    """Per distinct score t: precision and recall of 'score >= t'."""
    P, _ = _class_totals(scored, label)
    c = _descending_counts(scored, label, score)
    return c.select(F.col("score").alias("threshold"),
                    (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                    _rate("cum_pos", P).alias("recall"))

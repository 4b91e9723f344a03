"""Classifier evaluation over (label, probability) rows, per group.

Every operator takes ``by`` columns (model, fold, month...) so one
implementation serves candidate comparison, cross-validation and monitoring.
Threshold sweeps work on one row per distinct score: counts of positives and
negatives strictly below each score come from ``bucketed_prefix_sums``, which
spreads each group's scores over 1,024 buckets instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.ranking import bucketed_prefix_sums, score_bucket


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 on a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def usable(scored: DataFrame, label: str = "label", prob: str = "probability") -> DataFrame:
    """Rows with both a label and a probability."""
    return scored.where(F.col(label).isNotNull() & F.col(prob).isNotNull())


def confusion(scored: DataFrame, by: Sequence[str], threshold: float = 0.5,
              label: str = "label", prob: str = "probability") -> DataFrame:
    """tp, fp, fn, tn and rows per group at ``probability >= threshold``."""
    pos = F.col(prob) >= threshold
    y = F.col(label) == 1
    return scored.groupBy(*by).agg(
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & y).alias("fn"), F.count_if(~pos & ~y).alias("tn"),
        F.count(F.lit(1)).alias("rows"))


def rates(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    # From counts, so that equal F1 values are equal numbers and tie.
    f1 = _ratio(2 * tp, 2 * tp + fp + fn)
    return precision, recall, f1


def classification_metrics(scored: DataFrame, by: Sequence[str], threshold: float = 0.5,
                           label: str = "label", prob: str = "probability") -> DataFrame:
    c = confusion(scored, by, threshold, label, prob)
    precision, recall, f1 = rates(F.col("tp"), F.col("fp"), F.col("fn"))
    return c.select(*by, "tp", "fp", "fn", "tn",
                    _ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def score_table(scored: DataFrame, by: Sequence[str], label: str = "label",
                prob: str = "probability", bucket=None) -> DataFrame:
    """One row per group and distinct score with positives and negatives below it.

    Adds group totals P and N (by window over the small per-group table).
    """
    keys = list(by) or ["_all"]
    staged = scored if by else scored.withColumn("_all", F.lit(0))
    g = staged.groupBy(*keys, prob).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                        F.count_if(F.col(label) == 0).alias("neg"))
    b = score_bucket(F.col(prob)) if bucket is None else bucket(F.col(prob))
    swept = bucketed_prefix_sums(g, keys, b, [F.col(prob)], ["pos", "neg"])
    totals = g.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = swept.join(totals, keys)
    return joined if by else joined.drop("_all")


def auc(scored: DataFrame, by: Sequence[str], label: str = "label",
        prob: str = "probability", bucket=None) -> DataFrame:
    """Positives, negatives and the tie-aware AUC (Mann-Whitney) per group.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2) / (P * N),
    which equals the trapezoid area under the ROC curve; null for one class.
    Scores outside [0, 1] (margins) need a ``bucket`` function monotone in them.
    """
    t = score_table(scored, by, label, prob, bucket)
    return (t.groupBy(*by)
            .agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                 F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"))
            .select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                    F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None))
                    .otherwise(F.col("_u") / (F.col("positives") * F.col("negatives")))
                    .cast("double").alias("auc")))


def roc_curve(scored: DataFrame, by: Sequence[str], label: str = "label",
              prob: str = "probability") -> DataFrame:
    """tpr and fpr at each distinct score t (share of each class with score >= t)."""
    t = score_table(scored, by, label, prob).where((F.col("P") > 0) & (F.col("N") > 0))
    return t.select(*by, F.col(prob).alias("threshold"),
                    ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"),
                    ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"))


def threshold_sweep(scored: DataFrame, by: Sequence[str], label: str = "label",
                    prob: str = "probability") -> DataFrame:
    """Precision, recall and F1 at every distinct score used as the threshold."""
    t = score_table(scored, by, label, prob)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    fn = F.col("pos_below")
    precision, recall, f1 = rates(tp, fp, fn)
    return t.select(*by, F.col(prob).alias("threshold"), precision.alias("precision"),
                    recall.alias("recall"), f1.alias("f1"))


def tune_threshold(scored: DataFrame, by: Sequence[str], min_recall: float = 0.60,
                   min_precision: float = 0.65, label: str = "label",
                   prob: str = "probability") -> DataFrame:
    """Best-F1 threshold meeting both floors, else best F1 overall flagged infeasible.

    Ties go to the higher threshold. The choice is a max over
    (feasible, f1, threshold), combined map-side per group.
    """
    s = threshold_sweep(scored, by, label, prob).withColumn(
        "feasible", (F.col("recall") >= min_recall) & (F.col("precision") >= min_precision))
    best = F.max(F.struct("feasible", "f1", "threshold", "precision", "recall")).alias("b")
    return s.groupBy(*by).agg(best).select(
        *by, F.col("b.threshold").alias("threshold"), F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"), F.col("b.f1").alias("f1"),
        F.col("b.feasible").alias("feasible"))


def probability_losses(scored: DataFrame, by: Sequence[str], label: str = "label",
                       prob: str = "probability", eps: float = 1e-15) -> DataFrame:
    """Brier score and log loss (probabilities clipped to [eps, 1 - eps])."""
    p = F.col(prob)
    y = F.col(label)
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    ll = y * F.log(q) + (1 - y) * F.log(1 - q)
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(F.pow(p - y, 2)).alias("brier"),
                                   (-F.avg(ll)).alias("log_loss"))


def calibration_curve(scored: DataFrame, by: Sequence[str], bins: int = 10,
                      label: str = "label", prob: str = "probability") -> DataFrame:
    """Mean probability and observed rate in equal-width bins of [0, 1]."""
    p = F.col(prob)
    inside = scored.where((p >= 0) & (p <= 1))
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return (inside.groupBy(*by, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate")))


def campaign_value(scored: DataFrame, by: Sequence[str], threshold: float = 0.5,
                   offer_cost: float = 50.0, lifetime_value: float = 1000.0,
                   label: str = "label", prob: str = "probability") -> DataFrame:
    """Saved revenue (tp x lifetime value), campaign cost (flagged x offer cost), net and ROI."""
    flagged = F.col(prob) >= threshold
    g = scored.groupBy(*by).agg(F.count_if(flagged).alias("flagged"),
                                F.count_if(F.col(label) == 1).alias("churners"),
                                F.count_if(flagged & (F.col(label) == 1)).alias("tp"))
    saved = F.col("tp") * F.lit(lifetime_value)
    cost = F.col("flagged") * F.lit(offer_cost)
    return g.select(*by, F.col("flagged").cast("long"), F.col("churners").cast("long"),
                    saved.cast("double").alias("saved_revenue"),
                    cost.cast("double").alias("campaign_cost"),
                    (saved - cost).cast("double").alias("net_value"),
                    F.when(cost == 0, F.lit(None)).otherwise((saved - cost) / cost)
                    .cast("double").alias("roi"))


def model_metrics(scored: DataFrame, by: Sequence[str], threshold: float = 0.5,
                  label: str = "label", prob: str = "probability") -> DataFrame:
    """AUC, accuracy, F1, precision, recall and Brier score per group."""
    return (auc(scored, by, label, prob).select(*by, "auc")
            .join(classification_metrics(scored, by, threshold, label, prob), list(by))
            .join(probability_losses(scored, by, label, prob).select(*by, "brier"), list(by)))


def leaderboard(metrics: DataFrame, name: str = "model_name") -> DataFrame:
    """Rank groups by AUC (nulls last), then F1, precision, recall, lower Brier, name.

    The metrics table has one row per candidate, so the ranking window is tiny.
    """
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("f1").desc(),
                       F.col("precision").desc(), F.col("recall").desc(),
                       F.col("brier").asc(), F.col(name).asc())
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def promotion_gate(metrics: DataFrame, floors: dict, accuracy_target: float,
                   brier_target: float) -> DataFrame:
    """Promote when AUC, recall and precision all reach their floors; report the targets."""
    promoted = F.lit(True)
    for metric, floor in floors.items():
        promoted = promoted & F.coalesce(F.col(metric) >= floor, F.lit(False))
    return metrics.select("*", promoted.alias("promoted"),
                          (F.col("accuracy") >= accuracy_target).alias("accuracy_ok"),
                          (F.col("brier") <= brier_target).alias("brier_ok"))


def fold_summary(scored: DataFrame, model: str = "model_name", fold: str = "fold",
                 label: str = "label", prob: str = "probability") -> DataFrame:
    """Mean, population spread and range of per-fold AUC; folds without an AUC skipped."""
    per_fold = auc(scored, [model, fold], label, prob).where(F.col("auc").isNotNull())
    return per_fold.groupBy(model).agg(
        F.count(F.lit(1)).alias("folds"), F.avg("auc").alias("mean_auc"),
        F.stddev_pop("auc").alias("std_auc"), F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"))


def change_from_baseline(metrics: DataFrame, period: str, by: Sequence[str],
                         cols: Sequence[str] = ("auc", "precision", "recall", "flagged_share")) -> DataFrame:
    """Each metric's change from the group's first period.

    The first period per group is found with a min over (period, metrics)
    structs, which Spark combines map-side.
    """
    first = metrics.groupBy(*by).agg(F.min(F.struct(period, *cols)).alias("_b"))
    joined = metrics.join(first, list(by))
    return joined.select(*metrics.columns,
                         *[(F.col(c) - F.col(f"_b.{c}")).alias(f"{c}_change") for c in cols])

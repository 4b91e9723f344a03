"""Candidate-model evaluation jobs over out-of-fold holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.operators import calibration, fairness
from churnforge.operators import evaluate as ev
from churnforge.plans.customers import clean_subscribers
from churnforge.plans.sqltext import CLEAN_SUBSCRIBERS_CTE
from churnforge.session import read_table

MODEL = ["model_name"]
THRESHOLD = 0.5
FAIRNESS_ATTRIBUTES = ("gender", "SeniorCitizen")
OFFER_COST = 50.0
LIFETIME_VALUE = 1000.0


def holdout(spark: SparkSession, root: str) -> DataFrame:
    """Holdout scores with both a label and a probability."""
    return ev.usable(read_table(spark, root, "holdout_scores"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall and F1 per model at 0.5."""
    return ev.classification_metrics(holdout(spark, root), MODEL, THRESHOLD)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Tie-aware area under the ROC curve per model."""
    return ev.auc(holdout(spark, root), MODEL)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """True and false positive rates at every distinct score per model."""
    return ev.roc_curve(holdout(spark, root), MODEL)


def probability_losses(spark: SparkSession, root: str) -> DataFrame:
    """Brier score and log loss per model."""
    return ev.probability_losses(holdout(spark, root), MODEL)


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every model's scores as churn probabilities, calibrated on the other folds' outcomes."""
    return calibration.calibrate(read_table(spark, root, "holdout_scores")).select(
        "model_name", "customerID", "fold", "label", "probability", "calibrated")


def fairness_audit(spark: SparkSession, root: str) -> DataFrame:
    """How often each model flags, finds and wrongly flags customers, by gender and senior status."""
    scored = holdout(spark, root).where("label in (0, 1) and probability between 0 and 1")
    people = clean_subscribers(spark, root).select("customerID", *FAIRNESS_ATTRIBUTES)
    return fairness.group_rates(scored.join(people, "customerID", "left"), MODEL, FAIRNESS_ATTRIBUTES, THRESHOLD)


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted probability against observed churn in ten score bins per model."""
    return ev.calibration_curve(holdout(spark, root), MODEL)


def tune_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Best-F1 operating threshold under the recall and precision floors per model."""
    return ev.tune_threshold(holdout(spark, root), MODEL, spec.PROMOTION_FLOORS["recall"],
                             spec.PROMOTION_FLOORS["precision"])


def campaign_value(spark: SparkSession, root: str) -> DataFrame:
    """Saved revenue, cost, net value and ROI of a retention campaign per model."""
    return ev.campaign_value(holdout(spark, root), MODEL, THRESHOLD, OFFER_COST, LIFETIME_VALUE)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by AUC, then F1, precision, recall and lower Brier score."""
    m = ev.model_metrics(holdout(spark, root), MODEL, THRESHOLD)
    return ev.leaderboard(m).select("model_name", "rank", "auc", "f1", "precision", "recall", "brier")


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which models pass the AUC, recall and precision floors; accuracy and Brier reported."""
    m = ev.model_metrics(holdout(spark, root), MODEL, THRESHOLD)
    return ev.promotion_gate(m, spec.PROMOTION_FLOORS, spec.ACCURACY_TARGET, spec.BRIER_TARGET) \
        .select("model_name", "auc", "recall", "precision", "accuracy", "brier", "promoted",
                "accuracy_ok", "brier_ok")


def fold_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and range of each model's per-fold AUC."""
    return ev.fold_summary(holdout(spark, root))


_BASE = """s AS (SELECT * FROM holdout_scores WHERE label IS NOT NULL AND probability IS NOT NULL)"""

_CONF = """conf AS (SELECT model_name,
  count(*) FILTER (WHERE probability >= 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE probability >= 0.5 AND label <> 1) AS fp,
  count(*) FILTER (WHERE probability < 0.5 AND label = 1) AS fn,
  count(*) FILTER (WHERE probability < 0.5 AND label <> 1) AS tn, count(*) AS rows
  FROM s GROUP BY 1),
met AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy FROM conf),
met2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
  ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM met)"""

_SWEEP = """g AS (SELECT model_name, fold_key, probability,
  count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM (SELECT *, {fold} AS fold_key FROM s) GROUP BY 1, 2, 3),
c AS (SELECT *,
  COALESCE(sum(pos) OVER w, 0) AS pos_below, COALESCE(sum(neg) OVER w, 0) AS neg_below,
  sum(pos) OVER (PARTITION BY model_name, fold_key) AS P,
  sum(neg) OVER (PARTITION BY model_name, fold_key) AS N
  FROM g WINDOW w AS (PARTITION BY model_name, fold_key ORDER BY probability
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
a AS (SELECT model_name, fold_key, max(P) AS positives, max(N) AS negatives,
  CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
       ELSE sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS auc
  FROM c GROUP BY 1, 2)"""

_BRIER = """l AS (SELECT model_name, count(*) AS rows, avg(power(probability - label, 2)) AS brier,
  -avg(label * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
       + (1 - label) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15))) AS log_loss
  FROM s GROUP BY 1)"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_BASE}, {_CONF}
SELECT model_name, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM met2"""

ROC_AUC_SQL = f"""WITH {_BASE}, {_SWEEP.format(fold="0")}
SELECT model_name, positives, negatives, auc FROM a"""

ROC_CURVE_SQL = f"""WITH {_BASE}, {_SWEEP.format(fold="0")}
SELECT model_name, probability AS threshold, (P - pos_below) / P AS tpr, (N - neg_below) / N AS fpr
FROM c WHERE P > 0 AND N > 0"""

PROBABILITY_LOSSES_SQL = f"""WITH {_BASE}, {_BRIER} SELECT * FROM l"""

CALIBRATION_CURVE_SQL = f"""WITH {_BASE}
SELECT model_name, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
  avg(probability) AS mean_probability, avg(label) AS observed_rate
FROM s WHERE probability BETWEEN 0 AND 1 GROUP BY 1, 2"""

TUNE_THRESHOLD_SQL = f"""WITH {_BASE}, {_SWEEP.format(fold="0")},
t AS (SELECT model_name, probability AS threshold,
  CASE WHEN (P - pos_below) + (N - neg_below) = 0 THEN 0.0
       ELSE (P - pos_below) / ((P - pos_below) + (N - neg_below)) END AS precision,
  CASE WHEN P = 0 THEN 0.0 ELSE (P - pos_below) / P END AS recall,
  2 * (P - pos_below) / (P - pos_below + N - neg_below + P) AS f1 FROM c WHERE P + N > 0),
t2 AS (SELECT *,
  recall >= 0.6 AND precision >= 0.65 AS feasible FROM t)
SELECT model_name, threshold, precision, recall, f1, feasible FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name
    ORDER BY feasible DESC, f1 DESC, threshold DESC) AS rn FROM t2) WHERE rn = 1"""

CAMPAIGN_VALUE_SQL = f"""WITH {_BASE}, v AS (SELECT model_name,
  count(*) FILTER (WHERE probability >= 0.5) AS flagged,
  count(*) FILTER (WHERE label = 1) AS churners,
  count(*) FILTER (WHERE probability >= 0.5 AND label = 1) AS tp FROM s GROUP BY 1)
SELECT model_name, flagged, churners, tp * 1000.0 AS saved_revenue, flagged * 50.0 AS campaign_cost,
  tp * 1000.0 - flagged * 50.0 AS net_value,
  CASE WHEN flagged = 0 THEN NULL ELSE (tp * 1000.0 - flagged * 50.0) / (flagged * 50.0) END AS roi
FROM v"""

_ALL = f"""{_BASE}, {_CONF}, {_SWEEP.format(fold="0")}, {_BRIER},
m AS (SELECT met2.model_name, a.auc, met2.f1, met2.precision, met2.recall, met2.accuracy, l.brier
  FROM met2 JOIN a USING (model_name) JOIN l USING (model_name))"""

MODEL_LEADERBOARD_SQL = f"""WITH {_ALL}
SELECT model_name, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, f1 DESC, precision DESC,
  recall DESC, brier ASC, model_name ASC) AS INTEGER) AS rank, auc, f1, precision, recall, brier FROM m"""

PROMOTION_GATE_SQL = f"""WITH {_ALL}
SELECT model_name, auc, recall, precision, accuracy, brier,
  COALESCE(auc >= 0.85, false) AND recall >= 0.6 AND precision >= 0.65 AS promoted,
  accuracy >= 0.8 AS accuracy_ok, brier <= 0.2 AS brier_ok FROM m"""

FOLD_METRIC_SUMMARY_SQL = f"""WITH {_BASE}, {_SWEEP.format(fold="fold")}
SELECT model_name, count(*) AS folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc,
  min(auc) AS min_auc, max(auc) AS max_auc FROM a WHERE auc IS NOT NULL GROUP BY 1"""

FAIRNESS_AUDIT_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE},
s AS (SELECT h.*, c.gender, CAST(c.SeniorCitizen AS VARCHAR) AS senior FROM holdout_scores h LEFT JOIN clean c USING (customerID)
  WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1),
l AS (SELECT model_name, 'gender' AS attribute, gender AS group_value, label, probability >= {THRESHOLD} AS flag FROM s
  UNION ALL SELECT model_name, 'SeniorCitizen', senior, label, probability >= {THRESHOLD} FROM s),
every AS (SELECT model_name, avg(CAST(probability >= {THRESHOLD} AS INTEGER)) AS recall_of_all FROM s WHERE label = 1 GROUP BY 1)
SELECT model_name, attribute, group_value, count(*) AS customers, count(*) FILTER (WHERE label = 1) AS churners,
  avg(CAST(flag AS INTEGER)) AS flagged_share, avg(CAST(flag AS INTEGER)) FILTER (WHERE label = 1) AS recall,
  avg(CAST(flag AS INTEGER)) FILTER (WHERE label = 0) AS false_positive_rate, avg(label) FILTER (WHERE flag) AS precision,
  avg(CAST(flag AS INTEGER)) FILTER (WHERE label = 1) - any_value(recall_of_all) AS recall_gap
FROM l LEFT JOIN every USING (model_name) GROUP BY ALL"""

"""Monitoring jobs: prediction log, deployed-model quality, drift and the service log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.timeparts import utc_day, utc_month
from churnforge.operators import drift, evaluate, service
from churnforge.operators.logs import current_outcomes, dedupe_predictions
from churnforge.plans.datasets import MERGE_CHURN_OUTCOMES_SQL
from churnforge.session import read_table

PREDICTION_BASELINE_MONTH = "2026-01-01"


def dedupe_prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """The at-least-once prediction log with each prediction exactly once."""
    return dedupe_predictions(read_table(spark, root, "prediction_log"))


def _predictions(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """One row per prediction id with only the named columns.

    Rows sharing a prediction id are identical copies, so de-duplicating the
    projection equals projecting the de-duplicated log, and the scan reads only
    these columns (not the top-feature arrays).
    """
    return dedupe_predictions(read_table(spark, root, "prediction_log").select("prediction_id", *cols))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly PSI of logged churn scores against the first month."""
    return drift.prediction_drift(_predictions(spark, root, "scored_at", "churn_probability"),
                                  PREDICTION_BASELINE_MONTH)


def prediction_outcome_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Daily predictions, flagged share, mean score and customers per model version."""
    p = _predictions(spark, root, "scored_at", "model_version", "churn_prediction", "churn_probability",
                     "customerID")
    return (p.groupBy(utc_day(F.col("scored_at")).alias("day"), "model_version")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count_if(F.col("churn_prediction")).alias("flagged"),
                 F.avg("churn_probability").alias("mean_probability"),
                 F.count_distinct("customerID").alias("customers"))
            .select("day", "model_version", "predictions", "flagged",
                    (F.col("flagged") / F.col("predictions")).alias("flagged_share"),
                    "mean_probability", "customers"))


def customer_churn_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """How each customer's logged churn probability moved within a month, first to latest prediction.

    First and latest are a min and a max over structs, so a customer who is scored all day
    collapses before the shuffle.
    """
    p = _predictions(spark, root, "customerID", "scored_at", "churn_probability").where("customerID is not null")
    scored = F.struct("scored_at", "prediction_id", "churn_probability")
    ends = p.groupBy("customerID", utc_month(F.col("scored_at")).alias("month")).agg(
        F.count("*").alias("predictions"), F.min(scored)["churn_probability"].alias("first_probability"),
        F.max(scored)["churn_probability"].alias("latest_probability"))
    return ends.withColumn("change", F.expr("latest_probability - first_probability"))


def monitor_model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Deployed model quality per month and version against observed churn outcomes.

    Each customer counts once per month and version, with their latest
    prediction (a max over a struct, so a constantly scored customer collapses
    map-side before the join to labels).
    """
    p = _predictions(spark, root, "customerID", "scored_at", "model_version", "churn_probability",
                     "churn_prediction").where(F.col("customerID").isNotNull())
    latest = (p.groupBy(utc_month(F.col("scored_at")).alias("month"), "model_version", "customerID")
              .agg(F.max(F.struct("scored_at", "prediction_id", "churn_probability",
                                  "churn_prediction")).alias("b"))
              .select("month", "model_version", "customerID",
                      F.col("b.churn_probability").alias("probability"),
                      F.col("b.churn_prediction").alias("flag")))
    labels = current_outcomes(read_table(spark, root, "churn_outcomes")).select(
        "customerID", F.col("churned").alias("label"))
    joined = latest.join(labels, "customerID")
    by = ["month", "model_version"]
    y = F.col("label") == 1
    counts = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("flag") & y).alias("tp"), F.count_if(F.col("flag") & ~y).alias("fp"),
        F.count_if(~F.col("flag") & y).alias("fn"), F.count_if(F.col("flag")).alias("flagged"),
        F.count_if(y).alias("churners"))
    precision, recall, _ = evaluate.rates(F.col("tp"), F.col("fp"), F.col("fn"))
    aucs = evaluate.auc(joined, by).select(*by, "auc")
    return (counts.join(aucs, by, "left")
            .select("month", "model_version", F.col("customers").cast("long"), "auc",
                    precision.alias("precision"), recall.alias("recall"),
                    (F.col("flagged") / F.col("customers")).alias("flagged_share"),
                    (F.col("churners") / F.col("customers")).alias("churn_rate")))


def service_request_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly volume, error rates and latency percentiles per environment and endpoint."""
    return service.hourly_metrics(read_table(spark, root, "request_log"))


def service_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Warning and critical alerts from the hourly service metrics."""
    return service.alerts(service_request_metrics(spark, root))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily sketch-based latency percentiles per endpoint over the whole service log."""
    return service.daily_latency(read_table(spark, root, "request_log"))


_PRED = """p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log ORDER BY prediction_id)"""

DEDUPE_PREDICTION_LOG_SQL = f"WITH {_PRED} SELECT * FROM p"

PREDICTION_OUTCOME_DISTRIBUTION_SQL = f"""WITH {_PRED}
SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, model_version, count(*) AS predictions,
  count(*) FILTER (WHERE churn_prediction) AS flagged,
  count(*) FILTER (WHERE churn_prediction) / count(*) AS flagged_share,
  avg(churn_probability) AS mean_probability, count(DISTINCT customerID) AS customers
FROM p GROUP BY 1, 2"""

PREDICTION_DRIFT_SQL = f"""WITH {_PRED},
b AS (SELECT date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month,
  CASE WHEN churn_probability BETWEEN 0 AND 1 THEN CAST(least(floor(churn_probability * 10), 9) AS VARCHAR)
       ELSE 'out' END AS bin FROM p),
n AS (SELECT month, count(*) AS rows FROM b GROUP BY 1),
s AS (SELECT month, bin, count(*) / any_value(rows) AS share FROM b JOIN n USING (month) GROUP BY 1, 2),
base AS (SELECT bin, share FROM s WHERE month = DATE '{PREDICTION_BASELINE_MONTH}'),
bins AS (SELECT DISTINCT bin FROM s),
grid AS (SELECT n.month, bins.bin FROM n, bins),
t AS (SELECT grid.month, greatest(COALESCE(s.share, 0), 1e-6) AS c,
  greatest(COALESCE(base.share, 0), 1e-6) AS bb FROM grid
  LEFT JOIN s ON s.month = grid.month AND s.bin = grid.bin LEFT JOIN base ON base.bin = grid.bin)
SELECT t.month, any_value(n.rows) AS rows, sum((c - bb) * ln(c / bb)) AS psi,
  sum((c - bb) * ln(c / bb)) > 0.2 AS drifted FROM t JOIN n USING (month) GROUP BY t.month"""

MONITOR_MODEL_PERFORMANCE_SQL = f"""WITH {_PRED}, lab AS ({MERGE_CHURN_OUTCOMES_SQL}),
latest AS (SELECT * FROM (
  SELECT date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month, model_version, customerID,
    churn_probability AS prob, churn_prediction AS flag,
    row_number() OVER (PARTITION BY date_trunc('month', scored_at AT TIME ZONE 'UTC'), model_version,
      customerID ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM p WHERE customerID IS NOT NULL) WHERE rn = 1),
j AS (SELECT latest.*, lab.churned AS label FROM latest JOIN lab USING (customerID)),
g AS (SELECT month, model_version, prob, count(*) FILTER (WHERE label = 1) AS pos,
  count(*) FILTER (WHERE label = 0) AS neg FROM j GROUP BY 1, 2, 3),
c AS (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY month, model_version ORDER BY prob
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g),
a AS (SELECT month, model_version, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
  ELSE sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM c GROUP BY 1, 2),
m AS (SELECT month, model_version, count(*) AS customers,
  count(*) FILTER (WHERE flag AND label = 1) AS tp, count(*) FILTER (WHERE flag AND label = 0) AS fp,
  count(*) FILTER (WHERE NOT flag AND label = 1) AS fn, count(*) FILTER (WHERE flag) AS flagged,
  count(*) FILTER (WHERE label = 1) AS churners FROM j GROUP BY 1, 2)
SELECT month, model_version, customers, auc,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  flagged / customers AS flagged_share, churners / customers AS churn_rate
FROM m JOIN a USING (month, model_version)"""

_LINES = """l AS (SELECT DISTINCT * FROM request_log),
e AS (SELECT *, split_part(path, '?', 1) AS base FROM l),
x AS (SELECT *, CASE WHEN base <> '/' AND ends_with(base, '/') THEN base[1:-2] ELSE base END AS endpoint,
  CASE WHEN latency_ms >= 0 THEN latency_ms END AS lat FROM e)"""

SERVICE_REQUEST_METRICS_SQL = f"""WITH {_LINES}
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, environment, endpoint, count(*) AS requests,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS error_5xx_rate,
  count(*) FILTER (WHERE status_code IN (400, 422)) / count(*) AS validation_failure_rate,
  quantile_cont(lat, 0.5) AS p50_ms, quantile_cont(lat, 0.95) AS p95_ms, quantile_cont(lat, 0.99) AS p99_ms
FROM x GROUP BY 1, 2, 3"""

SERVICE_ALERTS_SQL = f"""WITH m AS ({SERVICE_REQUEST_METRICS_SQL}),
cells AS (
  SELECT window_start, environment, endpoint, 'p95_ms' AS metric, p95_ms AS observed,
    CAST(CASE WHEN p95_ms > 300 THEN 300 WHEN p95_ms > 150 THEN 150 END AS DOUBLE) AS threshold,
    CASE WHEN p95_ms > 300 THEN 'critical' WHEN p95_ms > 150 THEN 'warning' END AS severity FROM m
  UNION ALL
  SELECT window_start, environment, endpoint, 'error_5xx_rate', error_5xx_rate,
    CAST(CASE WHEN error_5xx_rate > 0.01 THEN 0.01 WHEN error_5xx_rate > 0.001 THEN 0.001 END AS DOUBLE),
    CASE WHEN error_5xx_rate > 0.01 THEN 'critical' WHEN error_5xx_rate > 0.001 THEN 'warning' END FROM m
  UNION ALL
  SELECT window_start, environment, endpoint, 'validation_failure_rate', validation_failure_rate,
    CAST(CASE WHEN validation_failure_rate > 0.005 THEN 0.005 END AS DOUBLE),
    CASE WHEN validation_failure_rate > 0.005 THEN 'warning' END FROM m)
SELECT * FROM cells WHERE severity IS NOT NULL"""


def model_performance_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly deployed-model quality with each metric's change since the version's first month."""
    return evaluate.change_from_baseline(monitor_model_performance(spark, root), "month", ["model_version"])


def prediction_shift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Warning rows for months whose logged score distribution shifted (PSI above 0.2)."""
    return service.drift_alerts(prediction_drift(spark, root))

CUSTOMER_CHURN_RISK_TREND_SQL = f"""WITH {_PRED},
t AS (SELECT customerID, date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS predictions,
  first(churn_probability ORDER BY scored_at, prediction_id) AS first_probability,
  last(churn_probability ORDER BY scored_at, prediction_id) AS latest_probability
  FROM p WHERE customerID IS NOT NULL GROUP BY 1, 2)
SELECT *, latest_probability - first_probability AS change FROM t"""

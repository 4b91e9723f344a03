"""Customer table jobs: cleaning, features, segment reports and profiles.

Each job takes a session and a data root holding the raw tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators import clean as clean_ops
from churnforge.operators import features as feat
from churnforge.operators import profile as prof
from churnforge.operators.survival import kaplan_meier
from churnforge.plans.sqltext import CLEAN_SUBSCRIBERS_CTE, FEATURES_SELECT, TENURE_GROUP_SQL
from churnforge.session import read_table


def raw_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriber_extract")


def clean_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """One typed, cleaned row per customer, keeping each customer's latest extract."""
    return clean_ops.clean_subscribers(raw_extract(spark, root))


def subscriber_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven engineered churn features of every cleaned customer."""
    return feat.subscriber_features(clean_subscribers(spark, root))


def feature_interactions(spark: SparkSession, root: str) -> DataFrame:
    """tenure x monthly charge and the contract | internet cross per customer."""
    return feat.feature_interactions(clean_subscribers(spark, root))


def internet_service_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The internet-dependent services folded into one category per customer."""
    return feat.internet_service_bundle(clean_subscribers(spark, root))


def churn_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Which contract and tenure segments churn most, and the monthly revenue they lose."""
    labelled = prof.labelled_segments(clean_subscribers(spark, root))
    return prof.churn_revenue_by_segment(labelled)


def churn_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Churn counts and rates per value of each main segment dimension, plus overall."""
    labelled = prof.labelled_segments(clean_subscribers(spark, root))
    return prof.churn_by_segment(labelled)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every cleaned customer column."""
    return prof.column_profile(clean_subscribers(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass approximate profile of the cleaned customer columns."""
    return prof.approx_column_profile(clean_subscribers(spark, root))


def numeric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of numeric customer features."""
    return prof.numeric_correlations(feat.with_features(clean_subscribers(spark, root)))


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers of each contract type who stay beyond each month of tenure."""
    known = clean_subscribers(spark, root).where("Churn is not null and tenure >= 0")
    return kaplan_meier(known, ["Contract"], "tenure", "Churn")


CLEAN_SUBSCRIBERS_SQL = f"WITH {CLEAN_SUBSCRIBERS_CTE}\nSELECT * FROM clean"

SUBSCRIBER_FEATURES_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}
SELECT customerID, {FEATURES_SELECT} FROM clean"""

FEATURE_INTERACTIONS_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}
SELECT customerID, CAST(tenure * MonthlyCharges AS DOUBLE) AS tenure_x_monthly,
  Contract || '|' || InternetService AS contract_x_internet FROM clean"""

INTERNET_SERVICE_BUNDLE_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}, parts AS (
  SELECT customerID, InternetService, concat_ws('+',
    CASE WHEN OnlineSecurity = 'Yes' THEN 'OnlineSecurity' END,
    CASE WHEN OnlineBackup = 'Yes' THEN 'OnlineBackup' END,
    CASE WHEN DeviceProtection = 'Yes' THEN 'DeviceProtection' END,
    CASE WHEN TechSupport = 'Yes' THEN 'TechSupport' END,
    CASE WHEN StreamingTV = 'Yes' THEN 'StreamingTV' END,
    CASE WHEN StreamingMovies = 'Yes' THEN 'StreamingMovies' END) AS active
  FROM clean)
SELECT customerID, CASE WHEN InternetService IS NULL THEN NULL
  WHEN InternetService = 'No' THEN 'none' WHEN active = '' THEN 'no_addons'
  ELSE active END AS internet_bundle FROM parts"""

CHURN_REVENUE_BY_SEGMENT_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}
SELECT Contract, {TENURE_GROUP_SQL} AS tenure_group, count(*) AS customers,
  count(*) FILTER (WHERE Churn = 1) AS churners,
  count(*) FILTER (WHERE Churn = 1) / count(*) AS churn_rate,
  COALESCE(sum(MonthlyCharges) FILTER (WHERE Churn = 1), 0.0) AS lost_monthly_revenue
FROM clean WHERE Churn IS NOT NULL GROUP BY 1, 2"""

CHURN_BY_SEGMENT_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}, lab AS (
  SELECT *, {TENURE_GROUP_SQL} AS tenure_group FROM clean WHERE Churn IS NOT NULL),
long AS (
  SELECT 'Contract' AS dimension, Contract AS value, Churn FROM lab
  UNION ALL SELECT 'tenure_group', tenure_group, Churn FROM lab
  UNION ALL SELECT 'InternetService', InternetService, Churn FROM lab
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, Churn FROM lab
  UNION ALL SELECT 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR), Churn FROM lab
  UNION ALL SELECT 'all', NULL, Churn FROM lab)
SELECT dimension, value, count(*) AS customers, count(*) FILTER (WHERE Churn = 1) AS churners,
  count(*) FILTER (WHERE Churn = 1) / count(*) AS churn_rate
FROM long GROUP BY dimension, value"""

_CORR_COLS = ["tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_charge",
              "num_addons", "SeniorCitizen", "Churn"]
_CORR_PAIRS = "\n  UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
    count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
    corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS correlation FROM feats"""
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])

NUMERIC_CORRELATIONS_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}, feats AS (
  SELECT *, {FEATURES_SELECT} FROM clean), pairs AS (
  {_CORR_PAIRS})
SELECT column_a, column_b, n,
  CASE WHEN n >= 2 AND NOT isnan(correlation) THEN correlation END AS correlation FROM pairs"""

RETENTION_CURVE_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE},
n AS (SELECT Contract, tenure, count(*) AS customers, count(*) FILTER (WHERE Churn = 1) AS churned
  FROM clean WHERE Churn IS NOT NULL AND tenure >= 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(customers) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM n)
SELECT Contract, tenure, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS retention FROM r"""

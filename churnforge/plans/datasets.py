"""Model-data jobs: splits, folds, class weights and transforms fitted on training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.operators import encode, split
from churnforge.operators.features import FEATURE_COLUMNS, feature_columns, interaction_columns, with_features
from churnforge.operators.logs import current_outcomes
from churnforge.operators.releases import publish_tables, read_published
from churnforge.plans.customers import clean_subscribers
from churnforge.plans.sqltext import CLEAN_SUBSCRIBERS_CTE, FEATURES_SELECT
from churnforge.session import read_table, run_folder, standing_folder


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return split.labelled_customers(clean_subscribers(spark, root))


def split_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned labelled customers with their split, all columns kept."""
    return split.stratified_split(labelled(spark, root))


def stored_split_customers(spark: SparkSession, root: str) -> DataFrame:
    """The split customers, written once for jobs that pass over them many times."""
    folder = run_folder(spark, "split_customers")
    split_customers(spark, root).write.parquet(folder)
    return spark.read.parquet(folder)


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_customers(spark, root).where(F.col("split") == "train")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """70/15/15 train, validation and test per labelled customer, class mix preserved."""
    return split_customers(spark, root).select(spec.ID_COLUMN, F.col("label").cast("int"), "split")


def save_splits(splits: DataFrame, path: str) -> None:
    """Write each split as Parquet, partitioned by split."""
    splits.write.mode("error").partitionBy("split").parquet(path)


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified cross-validation folds over the training customers."""
    return (split.assign_folds(train_rows(spark, root))
            .select(spec.ID_COLUMN, F.col("label").cast("int"), "fold"))


def shuffle_splits(spark: SparkSession, root: str) -> DataFrame:
    """Five independent stratified 85/15 hold-outs of the labelled customers."""
    return split.shuffle_splits(labelled(spark, root))


def merge_churn_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One current churn label per customer; later records correct earlier ones."""
    return current_outcomes(read_table(spark, root, "churn_outcomes"))


def time_ordered_splits(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window folds over churn outcomes ordered by effective date."""
    outcomes = merge_churn_outcomes(spark, root).where(F.col("effective_date").isNotNull())
    return split.time_splits(outcomes, "effective_date")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights and the positive-class ratio on the training rows."""
    return split.class_weights(train_rows(spark, root))


def impute_median_mode(spark: SparkSession, root: str) -> DataFrame:
    """Median fill values for numbers and modes for categories, fitted on training rows."""
    return encode.fill_value_table(train_rows(spark, root))


def outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """IQR fences fitted on training rows and how many cleaned values each would clip."""
    return encode.outlier_fences(train_rows(spark, root), clean_subscribers(spark, root))


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Standard-scaling statistics of the numeric features on training rows."""
    train = train_rows(spark, root).select("*", feature_columns()[0])
    return encode.scaler_table(train, ["tenure", "MonthlyCharges", "TotalCharges",
                                       "avg_monthly_charge"])


def one_hot_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Long-form one-hot cells of every customer, levels learned on training rows."""
    vocab = encode.fit_vocabulary(train_rows(spark, root))
    return vocab.one_hot(clean_subscribers(spark, root), spec.ID_COLUMN)


def ordinal_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Index of each customer's value among the training levels, -1 when unseen or null."""
    vocab = encode.fit_vocabulary(train_rows(spark, root))
    cells = [F.struct(F.lit(c).alias("column_name"), vocab.ordinal_code(c).alias("code"))
             for c in vocab.levels]
    return clean_subscribers(spark, root).select(spec.ID_COLUMN, F.inline(F.array(*cells)))


def model_ready(customers: DataFrame) -> DataFrame:
    """Split customers with gaps filled, outliers clipped and the seven features derived.

    Fill values and fences come from the train customers only. Categories stay as they are.
    """
    train = customers.where("split = 'train'")
    numbers = customers.withColumns({c: F.col(c).cast("double") for c in spec.NUMERIC_FEATURES})
    filled = encode.fit_fill_values(train).apply(numbers)
    fences = {c: f for c, f in encode.fit_fences(train).items() if f[0] is not None}
    typed = encode.apply_fences(filled, fences).withColumn("SeniorCitizen", F.col("SeniorCitizen").cast("int"))
    return with_features(typed).select(spec.ID_COLUMN, "split", *spec.SCORING_FIELDS, *FEATURE_COLUMNS, F.col("label").cast("int").alias(spec.TARGET_COLUMN))


def features_and_target_sets(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish the customers' model-ready features and their churn labels as two tables of one
    release; both joined again, with each customer's split.

    Readers get them with ``read_published(spark, folder, "features")`` and ``"target"``.
    """
    folder = folder or standing_folder(spark, "model_sets", root)
    ready = model_ready(stored_split_customers(spark, root))
    version = publish_tables(spark, {
        "features": ready.drop("split", spec.TARGET_COLUMN), "target": ready.select(spec.ID_COLUMN, spec.TARGET_COLUMN),
        "splits": ready.select(spec.ID_COLUMN, "split")}, folder)
    features, target, splits = (read_published(spark, folder, t, version) for t in ("features", "target", "splits"))
    return features.join(target, spec.ID_COLUMN).join(splits, spec.ID_COLUMN).select(*ready.columns)


CORRELATED_FEATURES = ("tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_charge",
                       "num_addons", "tenure_x_monthly")


def drop_correlated_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features kept or dropped for near-perfect correlation with an earlier one."""
    from churnforge.operators.selection import drop_correlated
    train = train_rows(spark, root).select("*", *feature_columns(), *interaction_columns())
    return drop_correlated(train, CORRELATED_FEATURES)


_SPLIT_CTE = f"""{CLEAN_SUBSCRIBERS_CTE}, lab AS (
  SELECT *, md5('42:' || customerID) AS okey FROM clean WHERE Churn IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Churn ORDER BY okey, customerID) AS r,
    count(*) OVER (PARTITION BY Churn) AS n FROM lab),
splits AS (
  SELECT *, CASE WHEN r <= (n * 70) // 100 THEN 'train'
                 WHEN r <= (n * 85) // 100 THEN 'validation' ELSE 'test' END AS split
  FROM ranked)"""

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT_CTE}\nSELECT customerID, Churn AS label, split FROM splits"

ASSIGN_FOLDS_SQL = f"""WITH {_SPLIT_CTE}
SELECT customerID, Churn AS label, CAST((r - 1) % 5 AS INTEGER) AS fold FROM splits
WHERE split = 'train'"""

SHUFFLE_SPLITS_SQL = f"""WITH {CLEAN_SUBSCRIBERS_CTE}, reps AS (
  SELECT customerID, Churn, j AS repeat, md5(CAST(42 + j AS VARCHAR) || ':' || customerID) AS okey
  FROM clean, range(5) t(j) WHERE Churn IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repeat, Churn ORDER BY okey, customerID) AS r,
  count(*) OVER (PARTITION BY repeat, Churn) AS n FROM reps)
SELECT customerID, CAST(repeat AS INTEGER) AS repeat, Churn AS label,
  CASE WHEN r <= (15 * n) // 100 THEN 'test' ELSE 'train' END AS split FROM ranked"""

MERGE_CHURN_OUTCOMES_SQL = """
SELECT customerID, churned, effective_date, recorded_at, source FROM (
  SELECT customerID, CASE WHEN trim(churned) = 'Yes' THEN 1 ELSE 0 END AS churned,
    effective_date, recorded_at, source,
    row_number() OVER (PARTITION BY customerID ORDER BY recorded_at DESC,
      (source = 'crm') DESC, (trim(churned) = 'Yes') DESC, effective_date DESC NULLS LAST) AS rn
  FROM churn_outcomes WHERE trim(churned) IN ('Yes', 'No')) WHERE rn = 1"""

TIME_ORDERED_SPLITS_SQL = f"""WITH cur AS ({MERGE_CHURN_OUTCOMES_SQL}),
ranked AS (SELECT customerID, row_number() OVER (ORDER BY effective_date, customerID) AS r,
  count(*) OVER () AS n FROM cur WHERE effective_date IS NOT NULL),
blocks AS (SELECT customerID, CAST(floor((r - 1) * 6 / n) AS INTEGER) AS block FROM ranked)
SELECT customerID, CAST(k AS INTEGER) AS fold, CASE WHEN block = k THEN 'test' ELSE 'train' END AS role
FROM blocks, range(1, 6) t(k) WHERE block <= k"""

CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT_CTE}, c AS (
  SELECT Churn AS label, count(*) AS rows FROM splits WHERE split = 'train' GROUP BY 1)
SELECT label, rows, (SELECT sum(rows) FROM c) / (2.0 * rows) AS balanced_weight,
  CASE WHEN label = 1 THEN (SELECT rows FROM c WHERE label = 0) / (SELECT rows FROM c WHERE label = 1)
       ELSE 1.0 END AS ratio_weight FROM c"""

_CATS = list(spec.CATEGORICAL_FEATURES)
_MODES = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, 'mode' AS method, CAST(NULL AS DOUBLE) AS fill_number,
  (SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM tr WHERE {c} IS NOT NULL
   GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS fill_text""" for c in _CATS)
_MEDIANS = "\nUNION ALL ".join(
    f"""SELECT '{c}', 'median', (SELECT quantile_cont({c}, 0.5) FROM tr), CAST(NULL AS VARCHAR)"""
    for c in spec.NUMERIC_FEATURES)

IMPUTE_MEDIAN_MODE_SQL = f"""WITH {_SPLIT_CTE}, tr AS (SELECT * FROM splits WHERE split = 'train')
{_MODES}
UNION ALL {_MEDIANS}"""

OUTLIER_FENCES_SQL = f"""WITH {_SPLIT_CTE}, tr AS (SELECT * FROM splits WHERE split = 'train'),
f AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75 FROM tr"
    for c in spec.NUMERIC_FEATURES)}),
g AS (SELECT *, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM f),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM clean"
                          for c in spec.NUMERIC_FEATURES)})
SELECT g.column_name, p25, p75, iqr, lower, upper,
  (SELECT count(*) FROM v WHERE v.column_name = g.column_name AND x < lower) AS below,
  (SELECT count(*) FROM v WHERE v.column_name = g.column_name AND x > upper) AS above
FROM g"""

FIT_SCALER_SQL = f"""WITH {_SPLIT_CTE}, tr AS (
  SELECT *, {FEATURES_SELECT} FROM splits WHERE split = 'train')
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, CASE WHEN stddev_pop({c}) IS NULL OR stddev_pop({c}) = 0 "
    f"THEN 1.0 ELSE stddev_pop({c}) END AS std FROM tr"
    for c in ("tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_charge"))}"""

_LEVELS = f"""levels AS (
  {" UNION ALL ".join(f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM tr WHERE {c} IS NOT NULL" for c in _CATS)}),
ordered AS (SELECT column_name, level,
  row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS idx FROM levels),
vals AS (
  {" UNION ALL ".join(f"SELECT customerID, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM clean" for c in _CATS)})"""

ONE_HOT_ENCODING_SQL = f"""WITH {_SPLIT_CTE}, tr AS (SELECT * FROM splits WHERE split = 'train'),
{_LEVELS}
SELECT vals.customerID, vals.column_name, ordered.level,
  CASE WHEN vals.v = ordered.level THEN 1 ELSE 0 END AS value
FROM vals JOIN ordered ON vals.column_name = ordered.column_name WHERE ordered.idx > 0"""

ORDINAL_ENCODING_SQL = f"""WITH {_SPLIT_CTE}, tr AS (SELECT * FROM splits WHERE split = 'train'),
{_LEVELS}
SELECT vals.customerID, vals.column_name, CAST(COALESCE(ordered.idx, -1) AS INTEGER) AS code
FROM vals LEFT JOIN ordered ON vals.column_name = ordered.column_name AND vals.v = ordered.level"""

_FILLED = ", ".join(
    [f"COALESCE({c}, (SELECT mode_of FROM modes WHERE column_name = '{c}')) AS {c}" for c in _CATS if c != "SeniorCitizen"]
    + ["COALESCE(SeniorCitizen, CAST((SELECT mode_of FROM modes WHERE column_name = 'SeniorCitizen') AS INTEGER)) AS SeniorCitizen"]
    + [f"""greatest(least(COALESCE(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM tr)),
  (SELECT upper FROM fences WHERE column_name = '{c}')), (SELECT lower FROM fences WHERE column_name = '{c}')) AS {c}""" for c in spec.NUMERIC_FEATURES])

FEATURES_AND_TARGET_SETS_SQL = f"""WITH {_SPLIT_CTE}, tr AS (SELECT * FROM splits WHERE split = 'train'),
modes AS (SELECT column_name, fill_text AS mode_of FROM ({_MODES})),
fences AS (SELECT column_name, lower, upper FROM ({OUTLIER_FENCES_SQL})),
filled AS (SELECT customerID, split, Churn, {_FILLED} FROM splits)
SELECT customerID, split, {", ".join(spec.SCORING_FIELDS)}, {FEATURES_SELECT}, Churn FROM filled"""

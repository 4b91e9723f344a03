"""The nightly run: from the landing folder to the list of customers to retain, with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.text import normalize
from churnforge.operators import linear
from churnforge.operators.clean import clean_subscribers
from churnforge.plans.scoring import production_model, save_predictions
from churnforge.session import read_table, run_folder, standing_folder
from churnforge.sources.extracts import take_in


def score_extracts(records: DataFrame, model: linear.LinearModel) -> DataFrame:
    """One scored row for each customer of the landed records, with the three strongest reasons.

    Ids are trimmed; records without one are left out. The latest record of a customer counts,
    and customers that lack a scoring field after cleaning have no score.
    """
    known = records.withColumn(spec.ID_COLUMN, normalize(spec.ID_COLUMN)).where(F.col(spec.ID_COLUMN).isNotNull())
    rows = linear.complete_rows(clean_subscribers(known, keep=["source_file"]))
    scored = linear.contributions(model, rows, keep=["source_file"])
    return scored.select(
        spec.ID_COLUMN, "source_file", "churn_probability", (F.col("churn_probability") >= model.threshold).alias("churn_prediction"),
        F.lit(model.threshold).alias("threshold"), F.lit(model.version).alias("model_version"),
        linear.top_contributions(F.col("contributions")).alias("top_features"))


def extract_scores(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Take in what has landed since the last run and score all customers of the accepted extracts.

    ``state`` is the folder that keeps the records and the ledger of finished files between runs.
    """
    records = take_in(spark, read_table(spark, root, "fetch_manifest"), read_table(spark, root, "landing_files"), state)
    return score_extracts(records, production_model(spark, root))


def score_new_extracts(spark: SparkSession, root: str) -> DataFrame:
    """From the landing folder to the retention list, written as Parquet: every customer of the
    accepted extracts with a churn probability and the three strongest reasons."""
    folder = run_folder(spark, "extract_scores")
    save_predictions(extract_scores(spark, root, standing_folder(spark, "extracts", root)), folder)
    return spark.read.parquet(folder)

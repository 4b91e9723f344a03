"""The daily run: check the extract, then write every table that other jobs and teams read.

Tables stand under one output folder, each in a folder named for the run. A table that a run
has finished is not written again, so repeating a run adds nothing. Merged tables (predictions
by id, churn labels by customer) grow only by what they lack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnforge.operators.clean import save_processed
from churnforge.operators.logs import merge_outcomes, merge_predictions
from churnforge.operators.quality import enforce
from churnforge.plans import nightly, scoring
from churnforge.plans.customers import clean_subscribers
from churnforge.plans.datasets import save_splits, stratified_split
from churnforge.plans.quality import quality_report
from churnforge.session import committed, read_table


def refresh(spark: SparkSession, root: str, output: str, run: str, halt: bool = True) -> dict[str, DataFrame]:
    """Write all tables of one run and return them by name.

    The quality report comes first; with ``halt``, a failed error-level rule ends the run
    there. Rejected scoring requests are kept beside the scored ones, and each drifted field
    is logged as a warning. A run that broke off while writing a table is repeated under a
    new name.
    """
    output = output.rstrip("/")

    def once(name: str, table: Callable[[SparkSession, str], DataFrame],
             save: Callable[[DataFrame, str], None] = scoring.save_predictions) -> DataFrame:
        folder = f"{output}/{name}/{run}"
        if not committed(spark, folder):
            save(table(spark, root), folder)
        return spark.read.parquet(folder)

    tables = {"quality_report": once("quality_report", quality_report)}
    if halt:
        enforce(tables["quality_report"])
    tables["customers"] = once("customers", clean_subscribers, save_processed)
    tables["splits"] = once("splits", stratified_split, save_splits)
    tables["customer_scores"] = once("customer_scores", scoring.score_customers_batch)
    tables["retention_list"] = once("retention_list", lambda s, r: nightly.extract_scores(s, r, f"{output}/extracts"))
    tables["request_scores"] = once("request_scores", scoring.score_api_requests)
    tables["rejected_requests"] = once("rejected_requests", scoring.request_rejections)
    tables["feature_drift"] = once("feature_drift", scoring.monitor_feature_drift)
    scoring.warn_on_drift(tables["feature_drift"])
    tables["predictions"] = merge_predictions(spark, read_table(spark, root, "prediction_log"), f"{output}/predictions")
    labels = merge_outcomes(spark, read_table(spark, root, "churn_outcomes"), f"{output}/churn_labels")
    tables["churn_labels"] = spark.read.parquet(labels)
    return tables

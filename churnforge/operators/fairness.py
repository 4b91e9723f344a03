"""Comparing how a model treats groups of customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_rates(scored: DataFrame, by: Sequence[str], attributes: Sequence[str], threshold: float = 0.5,
                label: str = "label", probability: str = "probability") -> DataFrame:
    """Per model and value of each attribute: customers, churners, and the model's rates among them.

    Values are compared as text and exactly; a missing value is a group of its own. A rate
    without any customer to count is null. recall_gap is the group's recall minus the model's.
    One aggregation reads the rows; the model's totals are sums over its groups.
    """
    values = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes]
    flagged, churned = F.col(probability) >= threshold, F.col(label) == 1
    counts = scored.select(*by, flagged.alias("flagged"), churned.alias("churned"), F.inline(F.array(*values))).groupBy(
        *by, "attribute", "group_value").agg(
        F.count("*").alias("customers"), F.count_if("churned").alias("churners"), F.count_if("flagged").alias("flags"),
        F.count_if(F.expr("flagged and churned")).alias("found"))
    model = Window.partitionBy(*by, "attribute")

    def ratio(part: str, whole: str) -> Column:
        return F.expr(f"({part}) / nullif({whole}, 0)")

    every = F.sum("found").over(model) / F.nullif(F.sum("churners").over(model), F.lit(0))
    return counts.select(
        *by, "attribute", "group_value", "customers", "churners", ratio("flags", "customers").alias("flagged_share"),
        ratio("found", "churners").alias("recall"), ratio("flags - found", "customers - churners").alias("false_positive_rate"),
        ratio("found", "flags").alias("precision"), (ratio("found", "churners") - every).alias("recall_gap"))

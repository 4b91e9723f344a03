"""How long customers stay, when some are still there and their end is not known yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(rows: DataFrame, by: Sequence[str], duration: str, left: str) -> DataFrame:
    """Per group and duration that occurs in it: at_risk, churned, and the share retained beyond it.

    ``left`` is 1 for customers who left at their ``duration`` and 0 for those last seen then, who
    count as at risk up to that point only. Customers are first counted per duration, so the running
    product sees one row for each, however many customers share it. Nulls form their own group.
    """
    counts = rows.groupBy(*by, duration).agg(F.count("*").alias("customers"), F.count_if(F.col(left) == 1).alias("churned"))
    longer = Window.partitionBy(*by).orderBy(duration).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to = Window.partitionBy(*by).orderBy(duration).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exposed = counts.withColumn("at_risk", F.sum("customers").over(longer))
    stay = 1 - F.col("churned") / F.col("at_risk")
    return exposed.select(*by, duration, "at_risk", "churned", F.product(stay).over(up_to).alias("retention"))

"""Isotonic calibration: from a model's scores to churn probabilities that can be trusted.

The fitted curve never falls and is as close as possible to the observed labels. It is found by
merging neighbouring scores whose churn rates fall. The scores of a group are merged within
ranges first, in parallel; what is left of each range, a few blocks of rising rates, is then
merged across the ranges, which gives the same curve as merging all scores at once. Of n labels
at most about n ** (2 / 3) blocks can remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["low", "high", "positives", "rows"]
#: Equal parts of [0, 1] in which scores meet the stretches of the curve.
CELLS = 1024


def merge_blocks(blocks: Iterable[tuple], kept: list[tuple] | None = None) -> list[tuple]:
    """``kept`` and then ``blocks``, in order of score, with neighbours joined until the share of
    positives rises from block to block."""
    kept = [] if kept is None else kept
    for low, high, positives, rows in blocks:
        while kept and kept[-1][2] * rows >= positives * kept[-1][3]:
            low, _, before, more = kept.pop()
            positives, rows = positives + before, rows + more
        kept.append((low, high, positives, rows))
    return kept


def isotonic_blocks(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The curve of each group of ``points`` (probability, positives, rows; one row per probability)
    as blocks of one value: low and high, the ends of their scores, positives and rows."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in points.select(*groups).schema]
    schema = ", ".join([*fields, "low double", "high double", "positives long", "rows long"])

    def frame(key: tuple, kept: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(kept, columns=BLOCK).assign(**dict(zip(groups, key)))[[*groups, *BLOCK]]

    def in_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, kept = None, []
        for batch in batches:
            for found, table in batch.groupby(list(groups), sort=False, dropna=False):
                if found != key and kept:
                    yield frame(key, kept)
                    kept = []
                key, kept = found, merge_blocks(table[BLOCK].itertuples(index=False, name=None), kept)
        if kept:
            yield frame(key, kept)

    def across(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        return frame(key, merge_blocks(table.sort_values("low")[BLOCK].itertuples(index=False, name=None)))

    order = [*groups, "low"]
    points = points.select(*groups, F.col("probability").alias("low"), F.col("probability").alias("high"), "positives", "rows")
    ranges = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(in_range, schema)
    return ranges.groupBy(*groups).applyInPandas(across, schema)


def curve_stretches(blocks: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The curve as stretches that cover [0, 1]: from ``start`` on, the value goes from ``at_start``
    to ``at_end``, reached at ``stop``. Outside the fitted scores the end values hold."""
    curve = blocks.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("low", "high", (F.col("positives") / F.col("rows")).alias("value")))).alias("curve"))
    level = "transform(curve, b -> struct(b.low as start, b.high as stop, b.value as at_start, b.value as at_end))"
    slope = ("transform(sequence(0, size(curve)), i -> struct("
             "if(i = 0, 0D, curve[i - 1].high) as start, if(i = size(curve), 1D, curve[i].low) as stop, "
             "curve[greatest(i - 1, 0)].value as at_start, curve[least(i, size(curve) - 1)].value as at_end))")
    return curve.select(*groups, F.inline(F.expr(f"concat({level}, {slope})")))


def calibrate(scored: DataFrame, model: str = "model_name", fold: str = "fold", label: str = "label",
              probability: str = "probability") -> DataFrame:
    """``scored`` with ``calibrated``: the value at each row's probability of the curve that was
    fitted on the model's labelled rows of all other folds.

    Between two fitted scores the value is interpolated, outside them the end value holds; it is
    null if no other fold has a label. Rows without a label are calibrated but shape no curve. Rows
    whose probability is null or outside [0, 1] are left out.
    """
    rows = scored.where(F.col(probability).between(0, 1))
    counts = rows.where(F.col(label).isin(0, 1)).groupBy(F.col(model).alias("m"), F.col(fold).alias("f"), F.col(probability).alias("probability")).agg(
        F.sum(label).alias("positives"), F.count("*").alias("rows"))
    held = rows.select(F.col(model).alias("m"), F.col(fold).alias("held_out")).distinct()
    points = counts.join(held, "m").where("not f <=> held_out").groupBy("m", "held_out", "probability").agg(
        F.sum("positives").alias("positives"), F.sum("rows").alias("rows"))
    stretches = curve_stretches(isotonic_blocks(points, ["m", "held_out"]), ["m", "held_out"])
    cell = F.floor(F.col(probability) * CELLS)
    cells = stretches.withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") * CELLS), F.floor(F.col("stop") * CELLS))))
    asked = rows.select(F.col(model).alias("m"), F.col(fold).alias("held_out"), F.col(probability).alias("p"), cell.alias("cell")).distinct()
    value = F.expr("if(stop = start, at_start, least(at_end, at_start + (p - start) / (stop - start) * (at_end - at_start)))")
    found = asked.join(cells, ["m", "held_out", "cell"]).where("p between start and stop").groupBy("m", "held_out", "p").agg(
        # A fitted score lies on a level stretch and may end its neighbours, which have the same value there.
        F.min_by(value, F.expr("at_start <> at_end")).alias("calibrated"))
    same = (F.col(model) == F.col("m")) & F.col(fold).eqNullSafe(F.col("held_out")) & (F.col(probability) == F.col("p"))
    return rows.join(found, same, "left").select(*scored.columns, "calibrated")

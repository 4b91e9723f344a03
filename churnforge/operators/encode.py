"""Transforms fitted on training rows: imputation, outlier fences, encodings, scaling.

Fitting runs one aggregation over the training rows and returns small
statistics (a fill value, two fences, a vocabulary, a mean and a spread per
column). Applying them is pure column arithmetic, so scoring never shuffles.
A fitted transform also renders itself as a SQL statement, which an MLlib
``SQLTransformer`` stores inside a saved pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import spec


def as_text(c: str) -> Column:
    """A categorical input as text (SeniorCitizen becomes '0'/'1')."""
    return F.col(c).cast("string")


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_num(v: float) -> str:
    return repr(float(v))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


@dataclass(frozen=True)
class FillValues:
    """Median fill values for numbers and most-frequent fill values for categories."""
    numbers: dict
    texts: dict

    def columns(self, df: DataFrame) -> list[Column]:
        out = []
        for c in df.columns:
            if c in self.numbers and self.numbers[c] is not None:
                out.append(F.coalesce(F.col(c), F.lit(self.numbers[c]).cast(df.schema[c].dataType)).alias(c))
            elif c in self.texts and self.texts[c] is not None:
                out.append(F.coalesce(as_text(c), F.lit(self.texts[c])).alias(c))
            else:
                out.append(F.col(c))
        return out

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns(df))


def fill_value_table(train: DataFrame, numeric: Sequence[str] = spec.NUMERIC_FEATURES,
                     categorical: Sequence[str] = spec.CATEGORICAL_FEATURES,
                     approx: bool = False) -> DataFrame:
    """Fill values as rows: column_name, method, fill_number, fill_text.

    Medians are exact continuous percentiles unless ``approx``; modes take the
    most frequent non-null text, ties to the smallest.
    """
    med = [(F.percentile_approx(F.col(c).cast("double"), 0.5, 10000) if approx
            else F.median(F.col(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(numeric)]
    medians = train.agg(*med).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit("median").alias("method"),
                 F.col(f"m{i}").alias("fill_number"),
                 F.lit(None).cast("string").alias("fill_text"))
        for i, c in enumerate(numeric)])))
    freq = _long_values(train, categorical).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    best = freq.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("b"))
    names = train.sparkSession.createDataFrame([(c,) for c in categorical], "column_name string")
    modes = (names.join(best, "column_name", "left")
             .select("column_name", F.lit("mode").alias("method"),
                     F.lit(None).cast("double").alias("fill_number"),
                     F.col("b.value").alias("fill_text")))
    return medians.unionByName(modes)


def fit_fill_values(train: DataFrame, numeric: Sequence[str] = spec.NUMERIC_FEATURES,
                    categorical: Sequence[str] = spec.CATEGORICAL_FEATURES) -> FillValues:
    rows = fill_value_table(train, numeric, categorical).collect()
    return FillValues({r["column_name"]: r["fill_number"] for r in rows if r["method"] == "median"},
                      {r["column_name"]: r["fill_text"] for r in rows if r["method"] == "mode"})


def outlier_fences(train: DataFrame, score: DataFrame, cols: Sequence[str] = spec.NUMERIC_FEATURES,
                   k: float = 1.5) -> DataFrame:
    """IQR fences fitted on ``train`` and how many values of ``score`` fall outside.

    The fences are one aggregation over the training rows; the counts are one
    aggregation over the scored rows, joined on the column name.
    """
    q = [F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q{i}")
         for i, c in enumerate(cols)]
    fences = train.agg(*q).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}")[0].alias("p25"),
                 F.col(f"q{i}")[1].alias("p75")) for i, c in enumerate(cols)])))
    fences = fences.select("*", (F.col("p75") - F.col("p25")).alias("iqr"))
    fences = fences.select("*", (F.col("p25") - k * F.col("iqr")).alias("lower"),
                           (F.col("p75") + k * F.col("iqr")).alias("upper"))
    values = score.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])))
    counted = (values.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
               .groupBy("column_name")
               .agg(F.count_if(F.col("v") < F.col("lower")).alias("below"),
                    F.count_if(F.col("v") > F.col("upper")).alias("above")))
    return (fences.join(counted, "column_name", "left")
            .select("column_name", "p25", "p75", "iqr", "lower", "upper",
                    F.coalesce("below", F.lit(0)).cast("long").alias("below"),
                    F.coalesce("above", F.lit(0)).cast("long").alias("above")))


def fit_fences(train: DataFrame, cols: Sequence[str] = spec.NUMERIC_FEATURES, method: str = "iqr",
               k: float | None = None) -> dict:
    """Outlier fences per column: IQR (k = 1.5) or mean +- k standard deviations (k = 3.0)."""
    if method not in ("iqr", "zscore"):
        raise ValueError(f"unknown outlier method {method}")
    if method == "iqr":
        k = 1.5 if k is None else k
        rows = outlier_fences(train, train.limit(0), cols, k).collect()
        return {r["column_name"]: (r["lower"], r["upper"]) for r in rows}
    k = 3.0 if k is None else k
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (stats[f"m{i}"] - k * stats[f"s{i}"], stats[f"m{i}"] + k * stats[f"s{i}"])
            for i, c in enumerate(cols) if stats[f"m{i}"] is not None}


def apply_fences(df: DataFrame, fences: dict, action: str = "clip") -> DataFrame:
    """Clip values to the fences, remove rows outside them, or leave them ('none').

    Removing is for training data only; scoring must clip or leave.
    """
    if action == "clip":
        return clip_columns(df, fences)
    if action == "remove":
        cond = F.lit(True)
        for c, (lo, hi) in fences.items():
            cond = cond & (F.col(c).isNull() | F.col(c).between(lo, hi))
        return df.where(cond)
    if action == "none":
        return df
    raise ValueError(f"unknown outlier action {action}")


def clip_columns(df: DataFrame, bounds: dict) -> DataFrame:
    """Clip each column to its (lower, upper) fences; nulls stay null."""
    out = []
    for c in df.columns:
        if c in bounds:
            lo, hi = bounds[c]
            x = F.col(c)
            out.append(F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
                       .cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted training levels per categorical column."""
    levels: dict

    def one_hot(self, df: DataFrame, key: str, drop_first: bool = True) -> DataFrame:
        """key, column_name, level, value: one 0/1 row for every kept level of every column.

        Each column's levels are one constant array, so the plan's size does not
        depend on their number.
        """
        cells = [F.struct(F.lit(c).alias("column_name"), as_text(c).alias("_text"),
                          F.lit(levels[1:] if drop_first else levels).cast("array<string>").alias("_levels"))
                 for c, levels in self.levels.items()]
        long = df.select(key, F.inline(F.array(*cells)))
        return long.select(key, "column_name", "_text", F.explode("_levels").alias("level")).select(
            key, "column_name", "level",
            F.coalesce((F.col("_text") == F.col("level")).cast("int"), F.lit(0)).alias("value"))

    def ordinal_code(self, c: str, unknown: int = -1) -> Column:
        """0-based index of the value among the sorted levels; ``unknown`` otherwise."""
        levels = self.levels[c]
        if not levels:
            return F.lit(unknown)
        mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
        return F.coalesce(F.try_element_at(mapping, as_text(c)), F.lit(unknown)).cast("int")

    def one_hot_sql(self, drop_first: bool = True) -> list[str]:
        """SELECT items producing one 0/1 column per kept level."""
        items = []
        for c, levels in self.levels.items():
            kept = levels[1:] if drop_first else levels
            for j, lv in enumerate(kept):
                items.append(f"CASE WHEN CAST(`{c}` AS STRING) = {_sql_str(lv)} THEN 1.0 ELSE 0.0 END"
                             f" AS `{c}__{j}`")
        return items

    def ordinal_sql(self, unknown: int = -1) -> list[str]:
        items = []
        for c, levels in self.levels.items():
            whens = " ".join(f"WHEN {_sql_str(lv)} THEN {i}" for i, lv in enumerate(levels))
            expr = f"CASE CAST(`{c}` AS STRING) {whens} ELSE {unknown} END" if levels else str(unknown)
            items.append(f"CAST({expr} AS DOUBLE) AS `{c}__code`")
        return items

    def one_hot_names(self, drop_first: bool = True) -> list[str]:
        return [f"{c}__{j}" for c, lv in self.levels.items()
                for j in range(len(lv) - (1 if drop_first and lv else 0))]

    def ordinal_names(self) -> list[str]:
        return [f"{c}__code" for c in self.levels]


def fit_vocabulary(train: DataFrame, cols: Sequence[str] = spec.CATEGORICAL_FEATURES) -> Vocabulary:
    """Distinct non-null training values per column, sorted by byte order.

    The distinct pairs are computed on the executors in one pass; only the
    vocabulary, which is part of the fitted model, reaches the driver.
    """
    found: dict = {c: [] for c in cols}
    for r in _long_values(train, cols).distinct().collect():
        found[r["column_name"]].append(r["value"])
    return Vocabulary({c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in found.items()})


def fit_categories(train: DataFrame,
                   cols: Sequence[str] = spec.CATEGORICAL_FEATURES) -> tuple[Vocabulary, dict]:
    """Vocabulary and most frequent value per column from one frequency pass.

    The (column, value) counts are aggregated on the executors; one row per
    training level is fetched. Mode ties go to the smallest text.
    """
    freq = _long_values(train, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    levels: dict = {c: [] for c in cols}
    best: dict = {}
    for r in freq.collect():
        c, v, n = r["column_name"], r["value"], r["n"]
        levels[c].append(v)
        key = (-n, v.encode("utf-8"))
        if c not in best or key < best[c][0]:
            best[c] = (key, v)
    vocab = Vocabulary({c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()})
    return vocab, {c: (best[c][1] if c in best else None) for c in cols}


def fit_medians(train: DataFrame, cols: Sequence[str] = spec.NUMERIC_FEATURES) -> dict:
    """Exact continuous median per numeric column (null when a column has no value)."""
    row = train.agg(*[F.median(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


@dataclass(frozen=True)
class ScalerStats:
    """Centre and spread per numeric column; scaled = (x - center) / scale."""
    center: dict
    scale: dict

    def columns(self, df: DataFrame) -> list[Column]:
        return [((F.col(c) - self.center[c]) / self.scale[c]).alias(c) if c in self.center
                else F.col(c) for c in df.columns]

    def sql(self, cols: Sequence[str]) -> list[str]:
        return [f"(`{c}` - {_sql_num(self.center[c])}) / {_sql_num(self.scale[c])} AS `{c}`"
                for c in cols]


def scaler_table(train: DataFrame, cols: Sequence[str], method: str = "standard") -> DataFrame:
    """Per column: mean and population standard deviation (1.0 when 0 or undefined).

    ``method`` may be 'standard', 'minmax' (minimum and range), 'robust' (median
    and IQR) or 'none'; a zero or undefined spread divides by 1.
    """
    if method not in ("standard", "minmax", "robust", "none"):
        raise ValueError(f"unknown scaling method {method}")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if method == "standard":
            aggs += [F.avg(x).alias(f"c{i}"), F.stddev_pop(x).alias(f"s{i}")]
        elif method == "minmax":
            aggs += [F.min(x).alias(f"c{i}"), (F.max(x) - F.min(x)).alias(f"s{i}")]
        elif method == "robust":
            q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
            aggs += [q[1].alias(f"c{i}"), (q[2] - q[0]).alias(f"s{i}")]
        else:
            aggs += [F.lit(0.0).alias(f"c{i}"), F.lit(1.0).alias(f"s{i}")]
    spread = lambda i: F.when(F.col(f"s{i}").isNull() | (F.col(f"s{i}") == 0), F.lit(1.0)) \
        .otherwise(F.col(f"s{i}"))
    return train.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("mean"), spread(i).alias("std"))
        for i, c in enumerate(cols)])))


def fit_scaler(train: DataFrame, cols: Sequence[str], method: str = "standard") -> ScalerStats:
    rows = scaler_table(train, cols, method).collect()
    return ScalerStats({r["column_name"]: (r["mean"] or 0.0) for r in rows},
                       {r["column_name"]: r["std"] for r in rows})

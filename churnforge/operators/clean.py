"""Cleaning: from the raw text extract to one typed row per customer.

Order of work: pick the latest extract row of each customer, trim white space,
turn null tokens into nulls, parse numbers strictly, fill derived totals, and
encode the label. Out-of-range and unknown values are kept for the quality
report to flag; nothing here drops a customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.text import normalize, parse_double, parse_int


def latest_per_customer(raw: DataFrame, columns: Sequence[str] = spec.CUSTOMER_COLUMNS,
                        key: str = spec.ID_COLUMN, loaded_col: str = "loaded_at",
                        source_col: str = "source_file") -> DataFrame:
    """Keep each customer's latest extract row.

    Ties on ``loaded_col`` go to the greatest ``source_col``, then to the greatest
    raw cells in column order, with nulls lowest. Done as a max over a struct, so
    Spark combines partial maxima before the shuffle and a customer with very
    many rows never lands whole in one task.
    """
    others = [c for c in columns if c != key]
    best = F.max(F.struct(F.col(loaded_col).alias("_loaded"),
                          F.col(source_col).alias("_source"),
                          *[F.col(c) for c in others])).alias("_best")
    return (raw.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in others],
                    F.col("_best._source").alias(source_col),
                    F.col("_best._loaded").alias(loaded_col)))


def parsed_columns(columns: Sequence[str] = spec.CUSTOMER_COLUMNS) -> list[Column]:
    """Normalised text for text columns and strictly parsed numbers for numeric ones."""
    out = []
    for c in columns:
        v = normalize(c)
        if c in spec.INT_COLUMNS:
            v = parse_int(v)
        elif c in spec.DOUBLE_COLUMNS:
            v = parse_double(v)
        out.append(v.alias(c))
    return out


def impute_total_charges(total: Column, tenure: Column, monthly: Column) -> Column:
    """A missing total is 0.0 at tenure 0, else tenure x monthly charge, else 0.0."""
    derived = F.when(tenure == 0, F.lit(0.0)).otherwise(tenure * monthly)
    return F.coalesce(total, derived, F.lit(0.0))


def encode_target(c: Column, positive: str = "Yes", negative: str = "No") -> Column:
    """1 for the positive label, 0 for the negative one, null for anything else."""
    return (F.when(c == positive, F.lit(1)).when(c == negative, F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def clean_subscribers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed, cleaned row per customer from the raw extract (21 columns).

    ``keep`` may add source_file and loaded_at of the row that was chosen.
    """
    latest = latest_per_customer(raw)
    typed = latest.select(*parsed_columns(), *keep)
    return typed.select(
        *[F.col(c) for c in spec.CUSTOMER_COLUMNS if c not in ("TotalCharges", "Churn")],
        impute_total_charges(F.col("TotalCharges"), F.col("tenure"),
                             F.col("MonthlyCharges")).alias("TotalCharges"),
        encode_target(F.col("Churn")).alias("Churn"), *keep,
    ).select(*spec.CUSTOMER_COLUMNS, *keep)


def parsed_extract(raw: DataFrame, keep: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """Every raw row (repeats included) with cleaned, typed values and no imputation."""
    return raw.select(*parsed_columns(), *keep)


def save_processed(clean: DataFrame, path: str, mode: str = "error") -> None:
    """Write the cleaned customer table to the processed zone as Parquet."""
    clean.write.mode(mode).parquet(path)


def select_features(df: DataFrame, groups: Sequence[str] | None = None,
                    key: str = spec.ID_COLUMN, target: str | None = spec.TARGET_COLUMN) -> DataFrame:
    """Project the chosen feature groups, carrying the id as a key (never as a feature)."""
    chosen = list(spec.FEATURE_GROUPS) if groups is None else list(groups)
    cols = [c for g in chosen for c in spec.FEATURE_GROUPS[g]]
    keep = [key] + cols + ([target] if target and target in df.columns else [])
    return df.select(*keep)

"""Table-quality rules over the raw text extract.

The rules share one normalisation (trim Unicode white space, null tokens to
null, strict number parsing). ``quality_report`` evaluates every rule in one
aggregation pipeline, and ``enforce`` halts a run when an error-level rule
fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.text import (DECIMAL_PATTERN, INT_PATTERN, is_missing, normalize,
                                       parse_double, parse_fails, parse_int)


class QualityGateError(RuntimeError):
    """Raised when an error-level quality rule fails."""


def _declared(c: str) -> tuple[str, str]:
    return ("int", INT_PATTERN) if c in spec.INT_COLUMNS else ("double", DECIMAL_PATTERN)


def _parsed(c: str) -> Column:
    n = normalize(c)
    return parse_int(n) if c in spec.INT_COLUMNS else parse_double(n)


def check_shape(df: DataFrame, columns: Sequence[str] = spec.CUSTOMER_COLUMNS,
                allowed_extra: Sequence[str] = ("source_file", "loaded_at"), check_order: bool = False,
                expected_rows: int | None = None, expected_columns: int | None = None) -> DataFrame:
    """Missing and extra columns, optional order and expected counts, as report rows.

    Only ``expected_rows`` needs a pass over the data (a count); the rest reads
    the schema.
    """
    present = list(df.columns)
    missing = [c for c in columns if c not in present]
    extra = [c for c in present if c not in columns and c not in allowed_extra]
    rows = [("missing_columns", float(len(missing)), ", ".join(missing) or None),
            ("extra_columns", float(len(extra)), ", ".join(extra) or None)]
    if check_order:
        ordered = [c for c in present if c in columns] == [c for c in columns if c in present]
        rows.append(("column_order", 0.0 if ordered else 1.0, None))
    if expected_columns is not None:
        n = len([c for c in present if c not in allowed_extra])
        rows.append(("column_count", float(n - expected_columns), str(n)))
    if expected_rows is not None:
        n = df.count()
        rows.append(("row_count", float(n - expected_rows), str(n)))
    out = df.sparkSession.createDataFrame(rows, "check string, observed double, detail string")
    return out.withColumn("passed", F.col("observed") == 0)


def type_parse_failures(raw: DataFrame,
                        cols: Sequence[str] = spec.INT_COLUMNS + spec.DOUBLE_COLUMNS) -> DataFrame:
    """Per numeric column: non-null values and those that fail to parse."""
    aggs = []
    for i, c in enumerate(cols):
        n = normalize(c)
        aggs += [F.count(n).alias(f"nn{i}"),
                 F.count_if(parse_fails(n, _declared(c)[1])).alias(f"f{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(_declared(c)[0]).alias("declared_type"),
                     F.col(f"nn{i}").alias("non_null"), F.col(f"f{i}").alias("failures"))
            for i, c in enumerate(cols)]
    return raw.agg(*aggs).select(F.inline(F.array(*rows)))


def duplicate_customer_ids(raw: DataFrame, key: str = spec.ID_COLUMN) -> DataFrame:
    """Ids on two or more rows, with the number of distinct versions among them.

    Rows are first grouped on every column (nulls equal), which collapses exact
    repeats with map-side combining; the second grouping runs on those counts.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1)
            .select(key, F.col("rows").cast("long"), F.col("versions").cast("long")))


def range_violations(raw: DataFrame, ranges: dict = spec.RANGES,
                     key: str = spec.ID_COLUMN, loaded_col: str = "loaded_at") -> DataFrame:
    """One row per raw row and column whose parsed value lies outside its bounds."""
    cells = [F.struct(F.lit(c).alias("column_name"), _parsed(c).cast("double").alias("value"))
             for c in ranges]
    lo = F.create_map(*[x for c, (a, _) in ranges.items() for x in (F.lit(c), F.lit(a))])
    hi = F.create_map(*[x for c, (_, b) in ranges.items() for x in (F.lit(c), F.lit(b))])
    long = raw.select(key, loaded_col, F.inline(F.array(*cells)))
    return long.where((F.col("value") < lo[F.col("column_name")])
                      | (F.col("value") > hi[F.col("column_name")]))


def domain_violations(raw: DataFrame, domains: dict = spec.DOMAINS) -> DataFrame:
    """Count of each trimmed value outside its column's allowed set."""
    cells = [F.struct(F.lit(c).alias("column_name"), normalize(c).alias("value"),
                      (~normalize(c).isin(*allowed)).alias("bad"))
             for c, allowed in domains.items()]
    return (raw.select(F.inline(F.array(*cells)))
            .where(F.col("bad"))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def missing_value_rates(raw: DataFrame, cols: Sequence[str] = spec.CUSTOMER_COLUMNS,
                        column_limit: float = spec.MAX_COLUMN_MISSING,
                        table_limit: float = spec.MAX_TABLE_MISSING) -> DataFrame:
    """Missing share per column and over all cells, against the two limits."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(is_missing(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    wide = raw.agg(*aggs)
    total = sum((F.col(f"m{i}") for i in range(len(cols))), F.lit(0))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"),
                     F.try_divide(F.col(f"m{i}"), F.col("rows")).alias("missing_fraction"),
                     F.lit(column_limit).alias("limit"))
            for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("*").alias("column_name"), total.alias("missing"),
                         F.try_divide(total, F.col("rows") * len(cols)).alias("missing_fraction"),
                         F.lit(table_limit).alias("limit")))
    return (wide.select(F.inline(F.array(*rows)))
            .select("column_name", F.col("missing").cast("long"), "missing_fraction",
                    F.coalesce(F.col("missing_fraction") <= F.col("limit"), F.lit(True))
                    .alias("passed")))


def _charge_gap() -> tuple[Column, Column, Column, Column]:
    tenure, monthly, total = _parsed("tenure"), _parsed("MonthlyCharges"), _parsed("TotalCharges")
    return tenure, monthly, total, total - tenure * monthly


def charge_consistency(raw: DataFrame, tolerance: float = spec.CONSISTENCY_TOLERANCE,
                       key: str = spec.ID_COLUMN, loaded_col: str = "loaded_at") -> DataFrame:
    """Raw rows whose total charge is off tenure x monthly charge by more than the tolerance."""
    tenure, monthly, total, gap = _charge_gap()
    return (raw.select(key, loaded_col, tenure.alias("tenure"), monthly.alias("MonthlyCharges"),
                       total.alias("TotalCharges"), gap.alias("difference"))
            .where(F.abs(F.col("difference")) > tolerance))


def _check(name: str, observed: Column, lower, upper, severity: str = "error") -> Column:
    return F.struct(F.lit(name).alias("check"), observed.cast("double").alias("observed"),
                    F.lit(lower).cast("double").alias("lower"),
                    F.lit(upper).cast("double").alias("upper"),
                    F.lit(severity).alias("severity"))


def quality_report(raw: DataFrame, columns: Sequence[str] = spec.CUSTOMER_COLUMNS,
                   extra_allowed: Sequence[str] = ("source_file", "loaded_at")) -> DataFrame:
    """Every table rule as one report row: observed value, bounds, pass flag, severity.

    One pipeline computes all rules: rows are grouped on every column (exact
    repeats collapse, with map-side combining), then on the customer id, then
    into a single row of counts. Rule conditions are weighted by the number of
    copies, so counts cover every raw row.
    """
    present = set(raw.columns)
    missing_cols = [c for c in columns if c not in present]
    extra_cols = [c for c in raw.columns if c not in columns and c not in extra_allowed]
    usable = [c for c in columns if c in present]

    counted: list[tuple[str, Column]] = []
    checks: list[Column] = [_check("columns", F.lit(len(missing_cols) + len(extra_cols)), None, 0)]
    for c in spec.INT_COLUMNS + spec.DOUBLE_COLUMNS:
        if c in present:
            counted.append((f"parse_{c}", parse_fails(normalize(c), _declared(c)[1])))
            checks.append(_check(f"parse:{c}", F.col(f"parse_{c}"), None, 0))
    checks.append(_check("unique_id", F.col("dup_ids"), None, 0))
    checks.append(_check("duplicate_rows", (F.col("rows") - F.col("distinct_rows")) / F.col("rows"),
                         None, spec.MAX_DUPLICATE_FRACTION))
    for c, (lo, hi) in spec.RANGES.items():
        if c in present:
            v = _parsed(c)
            counted.append((f"range_{c}", (v < lo) | (v > hi)))
            checks.append(_check(f"range:{c}", F.col(f"range_{c}"), None, 0))
    for c, allowed in spec.DOMAINS.items():
        if c in present:
            counted.append((f"domain_{c}", ~normalize(c).isin(*allowed)))
            checks.append(_check(f"domain:{c}", F.col(f"domain_{c}"), None, 0))
    for c in usable:
        counted.append((f"missing_{c}", is_missing(c)))
        checks.append(_check(f"missing:{c}", F.col(f"missing_{c}") / F.col("rows"),
                             None, spec.MAX_COLUMN_MISSING))
    all_missing = sum((F.col(f"missing_{c}") for c in usable), F.lit(0))
    checks.append(_check("missing:all", F.try_divide(all_missing, F.col("rows") * len(columns)),
                         None, spec.MAX_TABLE_MISSING))
    if "Churn" in present:
        churn = normalize("Churn")
        counted += [("yes", churn == "Yes"), ("labelled", churn.isin("Yes", "No"))]
        checks.append(_check("class_balance", F.try_divide(F.col("yes"), F.col("labelled")),
                             spec.CLASS_BALANCE[0], spec.CLASS_BALANCE[1]))
    if {"tenure", "MonthlyCharges", "TotalCharges"} <= present:
        gap = _charge_gap()[3]
        counted.append(("inconsistent", F.abs(gap) > spec.CONSISTENCY_TOLERANCE))
        checks.append(_check("consistency", F.col("inconsistent"), None, 0, "warning"))

    names = [n for n, _ in counted]
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    weighted = per_row.select(
        *([spec.ID_COLUMN] if spec.ID_COLUMN in present else []), "_n",
        *[F.when(cond, F.col("_n")).otherwise(F.lit(0)).alias(n) for n, cond in counted])
    if spec.ID_COLUMN in present:
        staged = (weighted.groupBy(spec.ID_COLUMN)
                  .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"),
                       *[F.sum(n).alias(n) for n in names]))
        dup_ids = F.count_if(F.col("_n") > 1)
    else:
        staged = weighted.withColumn("_versions", F.lit(1))
        dup_ids = F.lit(None).cast("long")
    one_row = staged.agg(F.sum("_n").alias("rows"), F.sum("_versions").alias("distinct_rows"),
                         dup_ids.alias("dup_ids"), *[F.sum(n).alias(n) for n in names])
    report = one_row.select(F.inline(F.array(*checks)))
    within = (F.col("lower").isNull() | (F.col("observed") >= F.col("lower"))) & \
             (F.col("upper").isNull() | (F.col("observed") <= F.col("upper")))
    return report.select("check", "observed", "lower", "upper",
                         F.coalesce(within, F.lit(False)).alias("passed"), "severity")


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` naming every failed error-level check.

    Only the failed rows are collected, so the driver holds at most one row
    per rule.
    """
    failed = [r["check"] for r in report.where(~F.col("passed") & (F.col("severity") == "error"))
              .select("check").orderBy("check").collect()]
    if failed:
        raise QualityGateError("quality checks failed: " + ", ".join(failed))

"""Quality jobs over the raw subscriber extract, and the halting gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge import spec
from churnforge.operators import quality as q
from churnforge.plans.sqltext import norm_sql, parsed_sql
from churnforge.session import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriber_extract")


def type_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Non-null numeric cells that do not parse as their declared type."""
    return q.type_parse_failures(_raw(spark, root))


def duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids on several raw rows: exact repeats versus conflicting versions."""
    return q.duplicate_customer_ids(_raw(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw values outside the tenure and charge bounds."""
    return q.range_violations(_raw(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each categorical column's allowed set."""
    return q.domain_violations(_raw(spark, root))


def missing_value_rates(spark: SparkSession, root: str) -> DataFrame:
    """Missing share per customer column and over all cells."""
    return q.missing_value_rates(_raw(spark, root))


def charge_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose total charge disagrees with tenure x monthly charge."""
    return q.charge_consistency(_raw(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every table rule as one report; pass it to ``quality_gate`` to halt on errors."""
    return q.quality_report(_raw(spark, root))


def quality_gate(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Write the report (when a path is given), then halt if an error rule failed."""
    report = quality_report(spark, root).cache()
    if report_path:
        report.write.mode("error").parquet(report_path)
    q.enforce(report)
    return report


_NUMERIC = list(spec.INT_COLUMNS + spec.DOUBLE_COLUMNS)
_PATTERN = {c: (r"[+-]?[0-9]+" if c in spec.INT_COLUMNS else r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
            for c in _NUMERIC}

TYPE_PARSE_FAILURES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{'int' if c in spec.INT_COLUMNS else 'double'}' AS declared_type,
  count({norm_sql(c)}) AS non_null,
  count(*) FILTER (WHERE {norm_sql(c)} IS NOT NULL
                   AND NOT regexp_full_match({norm_sql(c)}, '{_PATTERN[c]}')) AS failures
FROM subscriber_extract""" for c in _NUMERIC)

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customerID, count(*) AS rows,
  count(DISTINCT (customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
    MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport,
    StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges,
    TotalCharges, Churn, source_file, loaded_at)) AS versions
FROM subscriber_extract GROUP BY customerID HAVING count(*) > 1"""

RANGE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT customerID, loaded_at, '{c}' AS column_name, value FROM (
  SELECT customerID, loaded_at, CAST({parsed_sql(c)} AS DOUBLE) AS value FROM subscriber_extract)
WHERE value < {lo} OR value > {hi}""" for c, (lo, hi) in spec.RANGES.items())

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, v AS value, count(*) AS rows FROM (
  SELECT {norm_sql(c)} AS v FROM subscriber_extract)
WHERE v IS NOT NULL AND v NOT IN ({", ".join(f"'{a}'" for a in allowed)}) GROUP BY v"""
    for c, allowed in spec.DOMAINS.items())

_MISSING = {c: f"({norm_sql(c)} IS NULL)" for c in spec.CUSTOMER_COLUMNS}
MISSING_VALUE_RATES_SQL = "\nUNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_MISSING[c]}) AS missing,
  count(*) FILTER (WHERE {_MISSING[c]}) / count(*) AS missing_fraction,
  count(*) FILTER (WHERE {_MISSING[c]}) / count(*) <= {spec.MAX_COLUMN_MISSING} AS passed
FROM subscriber_extract""" for c in spec.CUSTOMER_COLUMNS]
    + [f"""SELECT '*', sum(m), sum(m) / (count(*) * 21), sum(m) / (count(*) * 21) <= {spec.MAX_TABLE_MISSING}
FROM (SELECT {" + ".join(f"CAST({_MISSING[c]} AS INTEGER)" for c in spec.CUSTOMER_COLUMNS)} AS m
      FROM subscriber_extract)"""])

CHARGE_CONSISTENCY_SQL = f"""SELECT * FROM (
  SELECT customerID, loaded_at, {parsed_sql('tenure')} AS tenure,
    {parsed_sql('MonthlyCharges')} AS MonthlyCharges, {parsed_sql('TotalCharges')} AS TotalCharges,
    {parsed_sql('TotalCharges')} - {parsed_sql('tenure')} * {parsed_sql('MonthlyCharges')} AS difference
  FROM subscriber_extract) WHERE abs(difference) > {spec.CONSISTENCY_TOLERANCE}"""


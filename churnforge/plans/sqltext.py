"""DuckDB SQL fragments for the result SQL that documents each job.

A job's result SQL states its output declaratively over the raw tables; the
tests compare the Spark job against it.
"""

from __future__ import annotations

from churnforge import spec

# RE2 spelling of the white space class used by the Spark cleaning expressions.
_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def norm_sql(x: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in spec.NULL_TOKENS)
    return f"(CASE WHEN {trim_sql(x)} IN ({tokens}) THEN NULL ELSE {trim_sql(x)} END)"


def int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_INT}') THEN TRY_CAST({x} AS INTEGER) END)"


def dec_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DEC}') THEN TRY_CAST({x} AS DOUBLE) END)"


def parsed_sql(c: str, src: str | None = None) -> str:
    """Normalised and strictly parsed value of a raw customer column."""
    n = norm_sql(src or c)
    if c in spec.INT_COLUMNS:
        return int_sql(n)
    if c in spec.DOUBLE_COLUMNS:
        return dec_sql(n)
    return n


_OTHER = [c for c in spec.CUSTOMER_COLUMNS if c != "customerID"]
_TIE_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in _OTHER)
_TYPED = ",\n    ".join(f'{parsed_sql(c)} AS "{c}"' for c in spec.CUSTOMER_COLUMNS)

# Cleaned customers as a CTE body: latest row per customer, typed and filled.
CLEAN_SUBSCRIBERS_CTE = f"""
latest_raw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID
        ORDER BY loaded_at DESC, source_file DESC, {_TIE_ORDER}) AS rn
    FROM subscriber_extract) WHERE rn = 1
), typed AS (
  SELECT
    {_TYPED}
  FROM latest_raw
), clean AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
    MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
    TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
    MonthlyCharges,
    COALESCE(TotalCharges, CASE WHEN tenure = 0 THEN 0.0 ELSE tenure * MonthlyCharges END, 0.0)
      AS TotalCharges,
    CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS Churn
  FROM typed
)"""

TENURE_GROUP_SQL = """(CASE WHEN tenure IS NULL OR tenure < 0 THEN NULL
  WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24'
  WHEN tenure <= 48 THEN '25-48' WHEN tenure <= 60 THEN '49-60' ELSE '61+' END)"""

# The seven engineered features over the clean CTE.
FEATURES_SELECT = f"""
  CASE WHEN tenure = 0 THEN 0.0 ELSE TotalCharges / tenure END AS avg_monthly_charge,
  {TENURE_GROUP_SQL} AS tenure_group,
  CAST(InternetService <> 'No' AS INTEGER) AS has_internet,
  CAST(PhoneService = 'Yes' AS INTEGER) AS has_phone,
  CAST((COALESCE(OnlineSecurity = 'Yes', false)::INT + COALESCE(OnlineBackup = 'Yes', false)::INT
   + COALESCE(DeviceProtection = 'Yes', false)::INT + COALESCE(TechSupport = 'Yes', false)::INT)
   AS INTEGER) AS num_addons,
  CAST(Contract = 'Month-to-month' AS INTEGER) AS is_month_to_month,
  CAST(PaymentMethod = 'Electronic check' AS INTEGER) AS is_electronic_check"""

"""The customer table specification: column roles, allowed values and bounds.

Every operator takes these as defaults, so a team with a different extract can
pass its own lists instead of editing code.
"""

from __future__ import annotations

# The 21 customer columns, in the order of the source extract.
CUSTOMER_COLUMNS = (
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
)

ID_COLUMN = "customerID"
TARGET_COLUMN = "Churn"

# Fields a scoring request carries: every customer column except the id and the label.
SCORING_FIELDS = tuple(c for c in CUSTOMER_COLUMNS if c not in (ID_COLUMN, TARGET_COLUMN))

# Declared types of the typed columns; all other columns are text.
INT_COLUMNS = ("SeniorCitizen", "tenure")
DOUBLE_COLUMNS = ("MonthlyCharges", "TotalCharges")
NUMERIC_FEATURES = ("tenure", "MonthlyCharges", "TotalCharges")

# Categorical model inputs (SeniorCitizen is encoded as text '0'/'1').
CATEGORICAL_FEATURES = (
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod",
)

# Cell values that mean "missing" once white space is trimmed.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL")

_YES_NO = ("Yes", "No")
_INTERNET_ADDON = ("Yes", "No", "No internet service")

# Allowed values per categorical column (exact, case-sensitive).
# PaymentMethod is an open set and is never checked.
DOMAINS = {
    "gender": ("Male", "Female"),
    "SeniorCitizen": ("0", "1"),
    "Partner": _YES_NO,
    "Dependents": _YES_NO,
    "PhoneService": _YES_NO,
    "MultipleLines": ("Yes", "No", "No phone service"),
    "InternetService": ("DSL", "Fiber optic", "No"),
    "OnlineSecurity": _INTERNET_ADDON,
    "OnlineBackup": _INTERNET_ADDON,
    "DeviceProtection": _INTERNET_ADDON,
    "TechSupport": _INTERNET_ADDON,
    "StreamingTV": _INTERNET_ADDON,
    "StreamingMovies": _INTERNET_ADDON,
    "Contract": ("Month-to-month", "One year", "Two year"),
    "PaperlessBilling": _YES_NO,
    "Churn": _YES_NO,
}

# Inclusive numeric bounds.
RANGES = {
    "tenure": (0.0, 100.0),
    "MonthlyCharges": (0.0, 500.0),
    "TotalCharges": (0.0, 10000.0),
}

# Quality thresholds.
MAX_COLUMN_MISSING = 0.10
MAX_TABLE_MISSING = 0.05
MAX_DUPLICATE_FRACTION = 0.01
CLASS_BALANCE = (0.15, 0.50)
CONSISTENCY_TOLERANCE = 1.0

# Internet-dependent services, in source order.
INTERNET_SERVICES = (
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
)
# Add-ons counted by num_addons (streaming services do not count).
ADDON_SERVICES = ("OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport")

# Tenure groups: inclusive upper month of each labelled bin; the last bin is open.
TENURE_GROUPS = ((12, "0-12"), (24, "13-24"), (48, "25-48"), (60, "49-60"))
TENURE_TOP_GROUP = "61+"

# Shuffle seed for reproducible splits.
SPLIT_SEED = 42

# Model promotion floors and reported targets.
PROMOTION_FLOORS = {"auc": 0.85, "recall": 0.60, "precision": 0.65}
ACCURACY_TARGET = 0.80
BRIER_TARGET = 0.20

# Feature groups of the customer table.
FEATURE_GROUPS = {
    "demographic": ("gender", "SeniorCitizen", "Partner", "Dependents"),
    "account": ("tenure", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges",
                "TotalCharges"),
    "service": ("PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"),
}

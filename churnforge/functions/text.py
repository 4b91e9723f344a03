"""Column expressions for trimming, null tokens and strict number parsing.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnforge import spec

# Unicode white space: Java's \s, the separator categories (which hold the
# no-break spaces) and the remaining control characters Python's str.isspace
# accepts.
WHITESPACE = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"
_TRIM_PATTERN = f"^{WHITESPACE}+|{WHITESPACE}+$"

# Strict numeric literals: an optional sign and ASCII digits, with an optional
# fraction for decimals ('.5' and '5.' included). No NaN, inf, exponent,
# type suffix or thousands separator.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def normalize(c: str | Column, tokens=spec.NULL_TOKENS) -> Column:
    """Trimmed text, or null when the cell is missing or a null token."""
    t = trim_all(c)
    return F.when(t.isin(*tokens), F.lit(None).cast("string")).otherwise(t)


def is_missing(c: str | Column, tokens=spec.NULL_TOKENS) -> Column:
    """True when the cell is null or a null token after trimming; never null."""
    return F.coalesce(trim_all(c).isin(*tokens), F.lit(True))


def parse_int(c: str | Column) -> Column:
    """Integer value of strict integer text, else null (overflow included)."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Double value of strict decimal text, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_fails(c: str | Column, pattern: str) -> Column:
    """True for a non-null value that does not match the literal pattern."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(pattern)


def safe_ratio(num: Column, den: Column, on_zero: float = 0.0) -> Column:
    """num / den, ``on_zero`` when den is 0, null when either is null."""
    return F.when(den == 0, F.lit(on_zero)).otherwise(num / den)


def clean_text(c: str | Column, strip: bool = True, lower: bool = False,
               special: bool = False) -> Column:
    """Trim white space; optionally lower-case and turn runs of other characters into '_'."""
    out = _col(c)
    if strip:
        out = trim_all(out)
    if lower:
        out = F.lower(out)
    if special:
        out = F.regexp_replace(out, r"[^\p{L}\p{N}]+", "_")
    return out

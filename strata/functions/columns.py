"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that staging treats as missing (compared after trimming, case-sensitive).
NULL_TOKENS = ["", "nan", "None", "null"]

WS_TRIM = r"^\s+|\s+$"

# A plain decimal number: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col_(c), WS_TRIM, "")


def normalize_status(c: str | Column) -> Column:
    """Lower-cased status with surrounding white space removed."""
    return F.lower(strip_ws(c))


def normalize_op(c: str | Column) -> Column:
    """Change-log operation, trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def null_tokens_to_null(c: str | Column) -> Column:
    """NULL when the trimmed text is a null token; the original value otherwise."""
    c = col_(c)
    return F.when(strip_ws(c).isin(NULL_TOKENS), F.lit(None)).otherwise(c)


def blank_to_null_trimmed(c: str | Column) -> Column:
    """Trimmed text, NULL when it is a null token."""
    t = strip_ws(c)
    return F.when(t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def safe_decimal(c: str | Column) -> Column:
    """Parse a plain decimal number from text; anything else is NULL, never an error."""
    t = blank_to_null_trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_ts_or_date(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight) as timestamp_ntz; other text NULL."""
    t = strip_ws(c)
    full = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    ts = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), full) \
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), day)
    return ts.cast("timestamp_ntz")


def parse_date(c: str | Column) -> Column:
    """'yyyy-MM-dd' as a date; other text NULL."""
    t = col_(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def year_month(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round through a decimal so results match decimal arithmetic in other engines."""
    return F.round(col_(c).cast("decimal(38,10)"), scale).cast("double")


def pct(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den * 100 rounded; NULL when den is 0 or NULL."""
    return round_half_up(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), scale)


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def days_fractional(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(86_400_000_000.0)


def surrogate(prefix: str, *parts: str | Column, sep: str = "_") -> Column:
    """prefix || part1 || sep || part2 ...; NULL when any part is NULL."""
    cols = [col_(p).cast("string") for p in parts]
    body = cols[0] if len(cols) == 1 else F.concat(*sum(([c, F.lit(sep)] for c in cols[:-1]), []), cols[-1])
    return F.concat(F.lit(prefix), body)


def payload_hash(columns: list[str]) -> Column:
    """SHA-256 (hex) of 'name:value' joined by '|' over non-NULL columns in name order."""
    parts = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}:"), F.col(c).cast("string")))
             for c in sorted(columns)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def snake_case(name: str) -> str:
    """PascalCase, camelCase or spaced names to snake_case; leading-underscore header names kept."""
    if name.startswith("_"):
        return name
    s = re.sub(r"[^0-9A-Za-z]+", "_", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"_+", "_", s.lower())
    return s.strip("_")


def sanitize_name(name: str) -> str:
    """Non-alphanumeric characters to '_', surrounding '_' removed."""
    return re.sub(r"[^0-9A-Za-z]", "_", name).strip("_")


def row_hash(columns: list[str]) -> Column:
    """SHA-256 (hex) of the business values joined by '|' in column order (NULL as empty text)."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]), 256)

"""Column expressions: text cleanup, recodes, bands and small lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space of any Unicode kind (tabs and no-break spaces included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(col(c), _OUTER_SPACE, "")


def is_blank(c) -> Column:
    """True for null or text made only of white space."""
    return col(c).isNull() | ~col(c).cast("string").rlike(r"(?U)\S")


def clean_zone(c) -> Column:
    """Zone ids are compared stripped and upper-cased."""
    return F.upper(strip_ws(c))


def zone_letter_restricted(c) -> Column:
    """Restricted when the text after the last ``ZONE-`` (trimmed) is ``D``."""
    z = col(c)
    tail = strip_ws(F.substring_index(z, "ZONE-", -1))
    return F.when(z.isNull(), F.lit(None)).otherwise(z.contains("ZONE-") & (tail == "D"))


def lookup(mapping: dict, c, default: Column | None = None) -> Column:
    """Map ``c`` through a literal dict; unmapped values give ``default`` (or stay)."""
    expr = None
    for key, value in mapping.items():
        cond = col(c) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = col(c) if default is None else default
    return fallback if expr is None else expr.otherwise(fallback)


def not_nan(c) -> Column:
    """True for a non-null, non-NaN number."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def at_least(c, threshold: float) -> Column:
    """``c >= threshold`` where null and NaN never qualify (Spark orders NaN above all)."""
    return F.coalesce(not_nan(c) & (col(c) >= F.lit(threshold)), F.lit(False))


# Risk bands of an integer score: lower bounds of critical, high and medium.
BAND_CRITICAL, BAND_HIGH, BAND_MEDIUM = 80, 60, 40


def risk_band(score) -> Column:
    s = col(score)
    return (F.when(s >= BAND_CRITICAL, "critical").when(s >= BAND_HIGH, "high")
             .when(s >= BAND_MEDIUM, "medium").otherwise("low"))


def micros(ts) -> Column:
    return F.unix_micros(col(ts))


MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

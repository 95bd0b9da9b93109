"""Column expressions that turn feed text into typed values.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of decimal numbers with white space around them. The cast checks their order; without
# other letters it can't take text such as 'NaN', 'Infinity', '1d' or '0x1p3' for a number.
NUMBER_CHARACTERS = r"^[0-9eE+.\-\s]+\z"
# A calendar date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An ISO date, optionally followed by a time of day (for role detection).
ISO_DATETIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                        r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?"
                        r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")

OPEN_END = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: Column | str) -> Column:
    """Text to double; anything that is not a finite decimal number becomes NULL.

    NaN, infinity, '.', empty text and other feed markers never parse, and a
    number too large for a double is NULL rather than infinity.
    """
    c, infinity = _col(c), float("inf")
    parsed = F.when(c.rlike(NUMBER_CHARACTERS), c.try_cast("double"))
    return F.nullif(F.nullif(parsed, F.lit(infinity)), F.lit(-infinity))


def coerce_date(c: Column | str) -> Column:
    """Text to date when it is exactly YYYY-MM-DD and a real day (years 0001 to
    9999), else NULL. The pattern fixes the layout; the cast checks the day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN) & ~c.startswith("0000"), c.try_cast("date"))


def is_active(c: Column | str) -> Column:
    """True when the catalog's active text, trimmed and case-folded, is 'true'."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("true"), F.lit(False))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it never sorts above numbers or poisons sums."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def tenor_years(c: Column | str) -> Column:
    """Maturity in years of a tenor label: 'nM' is n/12 years, 'nY' is n years."""
    c = F.upper(F.trim(_col(c)))
    n = F.regexp_extract(c, r"^([0-9]+(?:\.[0-9]+)?)[MY]$", 1).try_cast("double")
    return (F.when(c.endswith("M"), n / 12.0)
             .when(c.endswith("Y"), n))


def tenor_months(c: Column | str) -> Column:
    """Maturity in months of a tenor label."""
    return tenor_years(c) * 12.0

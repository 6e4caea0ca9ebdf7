r"""Parsing text fields into typed values.

Each rule comes as a validity test and a conversion, both plain Column
expressions, so they run inside whole-stage code generation. Strict rules
are guarded by a pattern first, which ends in ``\z`` because ``$`` would
also match before a final line end: Spark's casts alone accept too much
(``"1d"`` casts to a double, a tab pads an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional spaces around an optional sign and digits.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Decimal text once commas became points: sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with optional leading spaces (older term).
PADDED_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?\z"
# Day.month.year with one or two digits for day and month.
DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
DATE_FORMAT = "d.M.yyyy"
# Lenient number: point decimal with an optional exponent.
LENIENT_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: Column | str) -> Column:
    """Integer value of valid integer text; NULL otherwise (including overflow)."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def decimal_comma_text(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit("."))


def as_decimal_comma(c: Column | str, padded: bool = False) -> Column:
    """Double value of decimal text written with a comma or a point."""
    text = decimal_comma_text(c)
    pattern = PADDED_DECIMAL_PATTERN if padded else DECIMAL_PATTERN
    return F.when(text.rlike(pattern), F.trim(text).try_cast("double"))


def as_dmy_date(c: Column | str) -> Column:
    """Date of day.month.year text that names a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def as_lenient_double(c: Column | str) -> Column:
    """Point-decimal text as double after trimming spaces; anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(LENIENT_NUMBER_PATTERN), t.try_cast("double"))


def strict(value: Column, source: Column | str, message: str) -> Column:
    """``value``, but raise at run time when non-NULL ``source`` gave NULL.

    The error surfaces as a failed job, so no partial output is produced.
    """
    source = _col(source)
    return F.when(source.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(message + ": "), source))).otherwise(value)

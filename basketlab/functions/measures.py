"""Parsing of the numeric order fields: hour, day gap and quantity.

Sources send these as text or numbers with a stray minus sign, CSV missing
tokens and the odd non-number. The rules: NULL, empty text and the tokens
NA, N/A, null and NaN (any case) mean missing; anything else must be a
number, and its absolute value is rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value, compared lower-cased after stripping.
MISSING_TOKENS = ("", "na", "n/a", "null", "nan")

# A plain decimal number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def stripped_number(text: str) -> Column:
    """The absolute value of a stripped text column as a double, NULL when missing or bad."""
    t = F.col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.abs(t.try_cast("double")))


def is_bad_stripped(text: str, number: str) -> Column:
    """True when a stripped text column, read as column ``number``, is neither missing nor a number."""
    t = F.col(text)
    return t.isNotNull() & F.col(number).isNull() & ~F.lower(t).isin(*MISSING_TOKENS)


def wall_time(t: dt.datetime | None) -> Column:
    """A literal timestamp without time zone, whatever the session's zone."""
    return F.lit(None if t is None else t.isoformat(sep=" ")).cast("timestamp_ntz")


def reaches(number: Column, limit: float) -> Column:
    """True when the number, rounded to two places, is at least ``limit``."""
    # Rounding goes through text, so numbers far below the limit are passed over first.
    return F.coalesce((number > limit - 1) & (F.round(number, 2) >= limit), F.lit(False))


def round_int(value: Column) -> Column:
    """Round a non-negative double half up to an int; NULL when it does not fit."""
    return F.round(value, 0).try_cast("int")


def round_quantity(value: Column) -> Column:
    """Round a non-negative double half up to two places, as decimal(38,2)."""
    whole = value.try_cast("int")       # most quantities are whole and need no rounding
    return F.when(whole == value, whole.cast("decimal(38,2)")).otherwise(
        F.round(value, 2).try_cast("decimal(38,2)"))

"""Column expressions shared by the ingest and dataset jobs.

All helpers return plain ``Column`` expressions built from Spark SQL built-ins,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number written as text: optional sign, digits, optionally a
# fractional part made only of zeros ("12", "12.0", "12.").
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"


# A decimal number written as text; Java's own type suffixes ("1.5d") don't count.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Text such as ``"12"`` or ``"12.0"`` to a long; any other text to NULL.

    Unparsable ids therefore never match in an equi-join.
    """
    text = F.trim(_col(c).cast("string"))
    digits = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("long"))


def whole_int(c: Column | str) -> Column:
    """As :func:`whole_number`, but an int; a number that doesn't fit gives NULL."""
    return whole_number(c).try_cast("int")


def finite_double(c: Column | str) -> Column:
    """A number or numeric text to a finite double; anything else to NULL.

    Text like ``"n/a"`` gives NULL, and so do NaN and infinities, so that a
    missing value can never poison an average or a comparison.
    """
    text = _col(c).cast("string")
    value = F.when(text.rlike(DECIMAL_PATTERN), _col(c).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by NULL."""
    value = _col(c)
    return F.when(~F.isnan(value), value)


def kickoff_timestamp(c: Column | str) -> Column:
    """ISO kick-off text (``...T..:..:...000Z`` or ``+00:00``) to a UTC timestamp."""
    return F.try_to_timestamp(_col(c))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def folded_name(c: Column | str) -> Column:
    """A name without leading and trailing spaces and with A-Z in lower case."""
    return F.translate(F.trim(_col(c)), string.ascii_uppercase, string.ascii_lowercase)


def points_total(home: Column | str, away: Column | str) -> Column:
    """Both teams' points, a missing score counting as 0."""
    return F.coalesce(_col(home), F.lit(0)) + F.coalesce(_col(away), F.lit(0))


def usable_key(key: Column | str, team: Column | str) -> Column:
    """True when a record's key is neither NULL nor 0 and its team neither NULL nor ''."""
    return F.coalesce((_col(key) != 0) & (_col(team) != ""), F.lit(False))


def has_total_count(lines: Column | str) -> Column:
    """Number of quotes in a ``lines`` array whose total is neither NULL nor NaN (0 for NULL)."""
    arr = _col(lines)
    kept = F.filter(arr, lambda q: q["over_under"].isNotNull() & ~F.isnan(q["over_under"]))
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(kept)).cast("int")

"""Scalar column expressions: missing values, epochs, dates, JSON and text checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampNTZType, TimestampType

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 86_400_000

# Days since 1970 of 0001-01-01 and 9999-12-31, the dates that all clients can read.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

# Text forms accepted as numbers and as whole numbers.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing in the landed files; Spark would otherwise rank it above every number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _day_to_date(day: Column) -> Column:
    """The date of a day count since 1970; null outside the years 1 to 9999."""
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast("int")))


def epoch_seconds_to_date(c: Column | str) -> Column:
    """UTC day of an epoch-seconds value, independent of the session time zone; null out of range."""
    return _day_to_date(F.floor(_col(c).cast("double") / SECONDS_PER_DAY))


def epoch_millis_to_date(c: Column | str) -> Column:
    """UTC day of an epoch-milliseconds value; 23:59:59.999 stays on its own day, out of range is null."""
    return _day_to_date(F.floor(_col(c).cast("double") / MILLIS_PER_DAY))


def millis_to_timestamp(c: Column | str) -> Column:
    """The instant of an epoch-milliseconds value; null out of range."""
    return F.when(epoch_millis_to_date(c).isNotNull(), F.timestamp_millis(_col(c).try_cast("long")))


def parse_slash_date(c: Column | str) -> Column:
    """Parse ``YYYY/MM/DD``; text that is not a calendar date gives null."""
    return F.try_to_date(_col(c), "yyyy/MM/dd")


def is_number_text(c: Column | str) -> Column:
    """True when text reads as a decimal number (optionally signed, with exponent)."""
    return F.coalesce(_col(c).rlike(NUMBER_TEXT), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    """True when text reads as a whole number."""
    return F.coalesce(_col(c).rlike(INTEGER_TEXT), F.lit(False))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def descending_key(c: Column | str, data_type: DataType) -> Column:
    """A key whose ascending order is the descending order of ``c``.

    Lets one ``min(struct(...))`` aggregate express mixed sort directions.
    """
    c = _col(c)
    if isinstance(data_type, DateType):
        return -F.unix_date(c)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(data_type, NumericType):
        return -c
    raise TypeError(f"no descending key for {data_type}")

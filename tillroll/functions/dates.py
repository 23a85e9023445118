"""Date arithmetic in whole days, so that nothing depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    when,
    year,
)

MILLIS_PER_DAY = 86_400_000
# Inclusive ranges of epoch milliseconds: the years 1 to 9999, and all days that a date can hold.
FOUR_DIGIT_YEAR_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
FULL_DATE_RANGE_MS = (-(2**31) * MILLIS_PER_DAY, 2**31 * MILLIS_PER_DAY - 1)


def timestamp_literal(moment: datetime) -> Column:
    """A UTC time as a literal that compares with ``loaded_at`` and ``arrived_at``."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def load_date() -> Column:
    """The calendar date on which a bronze row was loaded."""
    return col("loaded_at").cast("date")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Months since the year 0, for differences and as a partition."""
    return year(day) * 12 + month(day) - 1


def month_partition(day: Column | str) -> Column:
    """One partition per month, and one more for rows without a date."""
    return coalesce(month_number(day), lit(-1))


def to_epoch_millis(day: Column | str) -> Column:
    """The epoch milliseconds of a day's UTC midnight."""
    return unix_date(day).cast("long") * MILLIS_PER_DAY


def from_epoch_millis(
    millis: Column, within: tuple[int, int] = FOUR_DIGIT_YEAR_RANGE_MS
) -> Column:
    """The UTC day of epoch milliseconds. Null outside the range."""
    day = call_function(
        "div", millis - pmod(millis, lit(MILLIS_PER_DAY)), lit(MILLIS_PER_DAY)
    )
    return when(millis.between(*within), date_from_unix_date(day.try_cast("int")))

"""Date arithmetic. Months are represented as consecutive integers, see `to_month_index`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.config import Calendar, month_index

DateLike = Column | str | date


def to_date_column(day: DateLike) -> Column:
    """Convert a column, column name or Python date to a column."""
    if isinstance(day, date):
        return F.lit(day.isoformat()).cast("date")
    return F.col(day) if isinstance(day, str) else day


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a timestamp literal that is independent of time zone settings."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def in_calendar_range(day: DateLike, calendar: Calendar) -> Column:
    """Match the same rows as a date dimension join, but allow Parquet predicate pushdown."""
    return to_date_column(day).between(
        to_date_column(calendar.start), to_date_column(calendar.end)
    )


def to_month_index(day: DateLike) -> Column:
    """Convert a date to a sequential month index, matching `config.month_index`."""
    if isinstance(day, date):
        return F.lit(month_index(day))
    return F.year(day) * 12 + F.month(day) - 1


def months_crossed(start: DateLike, end: DateLike) -> Column:
    """Count month boundaries between two dates: 31 January to 1 February is 1. May be negative."""
    return to_month_index(end) - to_month_index(start)


def days_between(start: DateLike, end: DateLike) -> Column:
    """Count day boundaries between two dates or timestamps. May be negative."""
    return F.datediff(to_date_column(end), to_date_column(start))


def hours_since_midnight(day: DateLike, moment: Column | str) -> Column:
    """Return the hours from the start of `day` to `moment`, rounded down."""
    return days_between(day, moment) * 24 + F.hour(moment)


def month_sequence(first: Column | int, last: Column | int) -> Column:
    """Return an array of months `first` to `last`, or null (explodes to no rows) if reversed."""
    first, last = F.lit(first), F.lit(last)
    return F.when(first <= last, F.sequence(first, last))


def year_from_month_index(month: Column) -> Column:
    """Extract the year from a `to_month_index` value."""
    return F.floor(month / 12).cast("int")


def month_of_year(month: Column) -> Column:
    """Extract the month number (1 to 12) from a `to_month_index` value."""
    return (F.pmod(month, F.lit(12)) + 1).cast("int")


def date_key(day: DateLike) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    day = to_date_column(day)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_key(month: Column) -> Column:
    """Convert a `to_month_index` value to the `date_key` of the month's first day."""
    return year_from_month_index(month) * 10_000 + month_of_year(month) * 100 + 1


def year_month(key: Column) -> Column:
    """Extract yyyyMM from a `date_key`."""
    return F.floor(key / 100).cast("int")


def sunday_week_of_year(day: DateLike) -> Column:
    """Return the week number, where weeks begin on Sunday and 1 January is always in week 1."""
    day = to_date_column(day)
    jan_1_offset = F.dayofweek(F.trunc(day, "year")) - 1
    return F.ceil((F.dayofyear(day) + jan_1_offset) / 7).cast("int")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set. Day bitmaps merge with `bit_or` before a shuffle."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

"""Date parsing and calendar arithmetic, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open-ended intervals.
OPEN_END = date(9999, 12, 31)

# Day/month/year with optional zero padding and a two- or four-digit year. Year 0000 is rejected.
_DMY_PATTERN = r"\A\d\d?+/\d\d?+/(?!0000)\d\d(?:\d\d)?+\z"
# Two-digit years at or above the pivot map to the 1900s, lower ones to the 2000s.
_CENTURY_PIVOT = "70"

_EPOCH = date(1970, 1, 1)
_FIRST_MONDAY = date(1970, 1, 5)


def parse_dmy(text: Column, strict: bool = False) -> Column:
    """Parse a day/month/year string such as ``7/9/20`` or ``07/09/2020`` into a date.

    Invalid input, including surrounding whitespace and nonexistent dates, returns null, or fails
    the query if ``strict`` is set. Null input returns null in both modes.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    century = (
        F.when(F.length(year) == 4, "")
        .when(year >= _CENTURY_PIVOT, "19")
        .otherwise("20")
    )
    iso_text = F.concat(century, year, F.lit("-"), month, F.lit("-"), day)
    parsed = F.when(text.rlike(_DMY_PATTERN), iso_text.try_cast("date"))
    if not strict:
        return parsed
    error_message = F.concat(F.lit("Not a day/month/year date: '"), text, F.lit("'"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(error_message)))


def sunday_week(date_col: Column) -> Column:
    """Return the week of the year (0 to 53), where week 1 starts on the first Sunday.

    This differs from Spark's ``weekofyear``, which uses ISO weeks.
    """
    return F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7).cast("int")


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return F.date_format(date_col, "EEEE")


def week_index(date_col: Column) -> Column:
    """Return a sequential Monday-to-Sunday week index that continues across year boundaries."""
    return F.floor(F.datediff(date_col, F.lit(_FIRST_MONDAY)) / 7).cast("int")


def week_start(index: Column) -> Column:
    """Return the Monday of the week with the given :func:`week_index`."""
    return F.date_add(F.lit(_FIRST_MONDAY), index * 7)


def month_label(date_col: Column) -> Column:
    """Return the first day of the month as a string, such as ``2020-03-01``."""
    return F.trunc(date_col, "month").cast("string")


def is_in_year(date_col: Column, year: int) -> Column:
    """Check whether the date is in ``year``, using a range to allow Parquet predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def month_index(date_col: Column) -> Column:
    """Return months since January 1970, so months can be counted and enumerated as integers."""
    return (F.year(date_col) - _EPOCH.year) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.add_months(F.lit(_EPOCH), index)


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(month_start(index))


def last_month_end(as_of: date) -> date:
    """Return the latest month-end date on or before ``as_of``."""
    return (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)

"""Date parsing and the month axis.

Months are indexed from 1 (January of the first year, 1990) so that December
2015 is 312. Labels decode the index back to a calendar year and month; the
``legacy`` labels reproduce old reports that decoded the index one month late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposcape.functions.codes import FIRST_YEAR, LAST_YEAR

# A year-month-day date with a four-digit year; month and day may omit leading zeros.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

FIRST_DATE = f"{FIRST_YEAR}-01-01"
LAST_DATE = f"{LAST_YEAR}-12-31"
LAST_MONTH = 12 * (LAST_YEAR - FIRST_YEAR + 1)


def parse_ymd(text: Column) -> Column:
    """The calendar date written as year-month-day, or null when it is not a real date."""
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "y-M-d"))


def in_series(date: Column) -> Column:
    """True when a date lies inside the monitoring series."""
    return date.between(F.lit(FIRST_DATE).cast("date"), F.lit(LAST_DATE).cast("date"))


def month_index(date: Column, epoch_year: int = FIRST_YEAR) -> Column:
    """1-based month index: January of ``epoch_year`` is 1."""
    return (F.lit(12) * (F.year(date) - F.lit(epoch_year)) + F.month(date)).cast("int")


def label_year(month_idx: Column, epoch_year: int = FIRST_YEAR) -> Column:
    """Calendar year of a 1-based month index."""
    return (F.lit(epoch_year) + F.floor((month_idx - F.lit(1)) / F.lit(12))).cast("int")


def label_month(month_idx: Column) -> Column:
    """Calendar month (1-12) of a 1-based month index."""
    return (F.pmod(month_idx - F.lit(1), F.lit(12)) + F.lit(1)).cast("int")


def legacy_year(month_idx: Column, epoch_year: int = FIRST_YEAR) -> Column:
    """Year label of the old reports, which decoded the index as if it started at 0."""
    return (F.lit(epoch_year) + F.floor(month_idx / F.lit(12))).cast("int")


def legacy_month(month_idx: Column) -> Column:
    """Month label of the old reports (one month late)."""
    return (F.pmod(month_idx, F.lit(12)) + F.lit(1)).cast("int")


def days_in_month_of_index(month_idx: Column, epoch_year: int = FIRST_YEAR) -> Column:
    """Number of calendar days in the month a 1-based index denotes."""
    first = F.make_date(label_year(month_idx, epoch_year), label_month(month_idx), F.lit(1))
    return F.dayofmonth(F.last_day(first)).cast("int")

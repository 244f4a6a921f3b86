"""Calendar expressions and the calendar dimension.

Facts carry dates as integer keys ``YYYYMMDD``; these helpers turn them into
dates and month starts without leaving the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default span of the conformed calendar. It is a parameter of the calendar
# dimension, not a property of the data: every fact date inside it finds its
# calendar row, and the table stays about 110,000 rows however large the
# facts grow.
CALENDAR_START = dt.date(1900, 1, 1)
CALENDAR_END = dt.date(2199, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(key: Column | str) -> Column:
    """Integer ``YYYYMMDD`` key to a date; NULL for a key that is no date."""
    key = _col(key)
    padded = F.lpad(key.cast("string"), 8, "0")
    return F.when(key.cast("bigint").between(1, 99_999_999), F.try_to_date(padded, "yyyyMMdd"))


def month_start(key: Column | str) -> Column:
    """First day of the month of an integer date key."""
    return F.trunc(date_from_key(key), "month")


def month_key(key: Column | str) -> Column:
    """Integer key of the first day of the month of an integer date key.

    A date key and its month key find the same year and month in the
    calendar, so facts can be summed per month before the calendar join.
    """
    return date_key(month_start(key))


def date_key(d: Column | str) -> Column:
    """Date to its integer ``YYYYMMDD`` key."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def calendar_dimension(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns follow the date dimension: integer key, date, year, quarter,
    month, full month name, day of month, ISO weekday (Monday is 1), full
    day name and a Monday-to-Friday flag. Names are English.
    """
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError(f"calendar end {end} is before start {start}")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, 1, numPartitions=1)
        .select(d.alias("fulldate"))
        .select(
            date_key("fulldate").alias("datekey"),
            "fulldate",
            F.year("fulldate").alias("year"),
            F.quarter("fulldate").alias("quarter"),
            F.month("fulldate").alias("month"),
            F.date_format("fulldate", "MMMM").alias("monthname"),
            F.dayofmonth("fulldate").alias("dayofmonth"),
            (F.weekday("fulldate") + 1).alias("dayofweek"),
            F.date_format("fulldate", "EEEE").alias("dayname"),
            (F.weekday("fulldate") < 5).alias("isweekday"),
        )
    )


def is_month_end(d: Column | str) -> Column:
    """The date is the last day of its month."""
    d = _col(d)
    return d == F.last_day(d)


def is_month_start(d: Column | str) -> Column:
    """The date is the first day of its month."""
    d = _col(d)
    return F.dayofmonth(d) == 1


def is_weekday(d: Column | str) -> Column:
    """The date falls Monday to Friday."""
    return F.weekday(_col(d)) < 5

"""Calendar helpers: month keys, month windows and feed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed request bounds and saved progress are naive minutes in this format.
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"


def month_key(date_col: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column) -> Column:
    """Months since year 0, so differences count whole months."""
    return F.year(date_col) * 12 + F.month(date_col)


def local_day(datetime_text: Column) -> Column:
    """Day of a feed ``datetime`` as written (first ten characters).

    Converting to UTC would move midnight local points to the previous day.
    """
    return F.to_date(F.substring(datetime_text, 1, 10), "yyyy-MM-dd")


def parse_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` to a naive timestamp; null when malformed."""
    return F.try_to_timestamp(text, F.lit(MINUTE_FORMAT)).cast("timestamp_ntz")


def format_minute(ts: Column) -> Column:
    return F.date_format(ts, MINUTE_FORMAT)


def month_windows(start: Column, end: Column) -> Column:
    """Array of ``struct(window_start, window_end)`` month windows.

    Windows run from day 1 00:00 to the last day 23:59 of each calendar
    month. The first start is floored to day 1 of its month and the last end
    is clipped to ``end``. An empty array when ``start`` is after ``end``.
    Both arguments are naive timestamps.
    """
    first = F.date_trunc("month", start).cast("timestamp_ntz")
    months = F.when(start <= end,
                    F.sequence(first, end.cast("timestamp_ntz"), F.expr("INTERVAL 1 MONTH")))
    months = F.coalesce(months, F.array().cast("array<timestamp_ntz>"))
    return F.transform(months, lambda m: F.struct(
        m.alias("window_start"),
        F.least(m + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 MINUTE"),
                end.cast("timestamp_ntz")).alias("window_end")))

"""Date, month and TIMESTAMP_NTZ helpers. All are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr, last_day, sequence, trunc, year

from cofferlake.functions.columns import ColumnOrName


def day(value: date) -> Column:
    """Return a date literal."""
    return expr(f"DATE '{value.isoformat()}'")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would interpret the value as local time and convert it."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def interval_literal(value: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def month_label(month: ColumnOrName) -> Column:
    """Format a month as `yyyy-MM`. Formatting is slow, so group by `month_start` first and format afterwards."""
    return date_format(month, "yyyy-MM")


def month_index(column: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(column) * 12 + F.month(column)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates covering `start` through the later date `end`, inclusive."""
    # Spark steps in local time, so a DST gap at midnight on the start date would exclude an end date on the 1st.
    return sequence(month_start(start), last_day(end), expr("INTERVAL 1 MONTH"))

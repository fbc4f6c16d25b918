"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_boundaries(start: Column, end: Column) -> Column:
    """Count the month boundaries crossed between two dates."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def completed_months(start: Column, end: Column) -> Column:
    """Count the full months between two dates. For example, 31 May to 30 June counts as zero."""
    return month_boundaries(start, end) - (
        F.dayofmonth(end) < F.dayofmonth(start)
    ).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date, F.weekday(date))


def development_age(accident_year: Column, calendar_year: Column) -> Column:
    """Return the number of months from the start of an accident year to the end of a calendar year."""
    return 12 * (calendar_year - accident_year + 1)

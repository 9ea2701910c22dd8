"""Date expressions that are independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "january february march april may june july august september october november december".split()

# Captures the month name, day and year of a date like "May 4, 2011". Year 0000 is invalid.
_LONG_DATE_PATTERN = r"\A([A-Za-z]+) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"


def epoch_seconds_to_date(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in the given time zone."""
    if time_zone != "UTC":
        seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
        )
    return F.date_from_unix_date(F.floor(seconds / 86400).try_cast("int"))


def yearmonth(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a yyyyMM integer."""
    date = epoch_seconds_to_date(seconds, time_zone)
    return F.year(date) * 100 + F.month(date)


def millis_to_seconds(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return F.floor(milliseconds / 1000)


def written_date(text: Column | str) -> Column:
    """Parse a date such as 'May 4, 2011'. Return null for other formats and invalid dates."""
    month_name, day, year = (
        F.regexp_extract(text, _LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.lit(MONTH_NAMES), F.lower(month_name))
    return F.concat_ws("-", year, month.cast("string"), day).try_cast("date")

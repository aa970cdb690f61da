"""UTC timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.functions.numbers import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_OFFSET_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
)
_NAIVE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _interval_since_epoch(naive_timestamp: Column) -> Column:
    return naive_timestamp.try_cast("timestamp_ntz") - _epoch_ntz()


def parse_offset_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[+-]HH:MM`` as a timestamp. Other formats and invalid dates yield null."""
    text = as_column(text)
    local_seconds = _interval_since_epoch(text.substr(1, 19)).cast("long")
    offset = (
        text.substr(21, 2).try_cast("int") * SECONDS_PER_HOUR
        + text.substr(24, 2).try_cast("int") * 60
    )
    sign = F.when(text.substr(20, 1) == "+", 1).otherwise(-1)
    return F.when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN),
        F.timestamp_seconds(local_seconds - sign * offset),
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as a UTC timestamp. Other formats and invalid dates yield null."""
    matched_text = F.regexp_extract(text, _NAIVE_TIMESTAMP_PATTERN, 0)
    return F.timestamp_seconds(
        _interval_since_epoch(matched_text).cast("decimal(18,6)")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day (0 to 23)."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def utc_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the UTC ``year``, ``month``, ``day`` and ``hour`` columns from a timestamp."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(timestamp),
    }


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, dropping fractional seconds."""
    return (_epoch_ntz() + F.unix_seconds(timestamp).cast("interval second")).cast(
        "string"
    )


def season(month: Column | str) -> Column:
    """Map a month number to its Northern Hemisphere meteorological season."""
    month = as_column(month)
    return (
        F.when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Fall")
        .otherwise("Winter")
    )


def day_name(day_of_week: Column | str) -> Column:
    """Map a day-of-week number (1 = Sunday) to its English name."""
    return F.element_at(F.lit(list(DAY_NAMES)), as_column(day_of_week))

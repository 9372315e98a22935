"""Date and time helpers based on epoch hours.

The library represents an hour as the number of whole hours since 1970-01-01 00:00 UTC. Integer hours
make efficient join keys and window frames, and keep results independent of the session time zone.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorsight.functions.columns import column, floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
HOURS_PER_DAY = 24

# A timestamp in the wrong unit produces dates such as the year 57000, which Python cannot represent. In date
# lists and partition values, UNKNOWN_DATE is the sentinel for all dates outside this range.
FIRST_REAL_DAY = date(1000, 1, 1)
LAST_REAL_DAY = date(9000, 12, 31)
UNKNOWN_DATE = date(1970, 1, 1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string to a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def hour_of(timestamp: Column | str) -> Column:
    """Return the epoch hour containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def is_on_hour(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls exactly on an hour boundary."""
    return F.unix_micros(timestamp) % MICROS_PER_HOUR == 0


def hour_to_timestamp(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(column(epoch_hour) * SECONDS_PER_HOUR)


def make_epoch_hour(day: Column | str, hour: Column | str) -> Column:
    """Build an epoch hour from a UTC date and an hour of the day."""
    return F.unix_date(day).cast("long") * HOURS_PER_DAY + column(hour)


def hour_of_day(epoch_hour: Column | str) -> Column:
    """Return the UTC hour of the day (0 to 23) for an epoch hour."""
    return F.pmod(column(epoch_hour), F.lit(HOURS_PER_DAY))


def hour_to_date(epoch_hour: Column | str) -> Column:
    """Return the UTC date of an epoch hour."""
    return F.date_from_unix_date(
        F.floor(column(epoch_hour) / HOURS_PER_DAY).cast("int")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return hour_to_date(hour_of(timestamp))


def valid_date_or_unknown(day: Column | str) -> Column:
    """Replace null or out-of-range dates with :data:`UNKNOWN_DATE`."""
    return F.when(
        column(day).between(FIRST_REAL_DAY, LAST_REAL_DAY), column(day)
    ).otherwise(UNKNOWN_DATE)


def is_in_dates(day: Column | str, dates: Collection[date]) -> Column:
    """Check whether a date is in ``dates``, using a predicate that can be pushed down to the scan."""
    is_match = column(day).isin(sorted(dates))
    return (
        is_match | ~column(day).between(FIRST_REAL_DAY, LAST_REAL_DAY)
        if UNKNOWN_DATE in dates
        else is_match
    )


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return the array of UTC dates spanned by the ``start`` and ``end`` timestamps, inclusive."""
    epoch_days = F.sequence(F.unix_date(utc_date(start)), F.unix_date(utc_date(end)))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in hours, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_HOUR)
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, floored."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def format_hour(epoch_hour: Column | str) -> Column:
    """Format an epoch hour as ``yyyyMMddHH``."""
    padded_hour = F.lpad(hour_of_day(epoch_hour).cast("string"), 2, "0")
    return F.concat(F.date_format(hour_to_date(epoch_hour), "yyyyMMdd"), padded_hour)


def parse_hour(text: Column | str) -> Column:
    """Parse ``yyyyMMddHH`` to an epoch hour, returning null unless it is ten digits forming a valid date and hour."""
    text = column(text)
    day = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")
    is_well_formed = text.rlike(r"^(?!0000)[0-9]{8}([01][0-9]|2[0-3])\z")
    return F.when(
        is_well_formed, make_epoch_hour(day, text.substr(9, 2).try_cast("int"))
    )


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, including fractional seconds only if nonzero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_HOUR))
    time_part = F.format_string(
        "T%02d:%02d:%02d.%06d",
        hour_of_day(hour_of(timestamp)),
        floor_div(micros, 60 * MICROS_PER_SECOND),
        floor_div(micros, MICROS_PER_SECOND) % 60,
        micros % MICROS_PER_SECOND,
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.regexp_replace(time_part, r"\.0{6}$", ""),
        F.lit("Z"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    datetime_pattern = (
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    )
    with_offset = F.when(
        text.rlike(datetime_pattern + r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"), text
    )
    return with_offset.when(
        text.rlike(datetime_pattern + r"\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")

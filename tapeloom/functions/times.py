"""Date and time parsing and arithmetic. Dates are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def parse_date(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse `text` as a date, returning null unless it matches `pattern` exactly."""
    parsed_date = utc_day(parse_instant(text, pattern))
    # Fast path for common formats: a cast is several times faster than the general parser.
    if pattern == "yyyy-MM-dd":
        return F.when(
            text.rlike(r"^[1-9]\d{3}-\d\d-\d\d\z"), text.try_cast("date")
        ).otherwise(parsed_date)
    if pattern == "dd-MMM-yyyy":
        month = F.find_in_set(text.substr(4, 3), F.lit(",".join(MONTHS))).cast("string")
        ymd_text = F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
        is_canonical = text.rlike(rf"^\d\d-({'|'.join(MONTHS)})-[1-9]\d{{3}}\z")
        return F.when(is_canonical, ymd_text.try_cast("date")).otherwise(parsed_date)
    return parsed_date


def parse_instant(text: Column, pattern: str) -> Column:
    """Parse `text` as a UTC timestamp, returning null unless it matches `pattern` exactly."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(f"{pattern}XXX"))
    return from_epoch_seconds(F.unix_seconds(parsed))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch `seconds` to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column) -> Column:
    """Return the timestamp for 00:00 UTC on `day`."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def is_recent(published: Column, now: Column) -> Column:
    """Return whether `published` is between the start of yesterday and `now`, inclusive."""
    return published.between(day_start(F.date_sub(utc_day(now), 1)), now)


def day_label(day: Column) -> Column:
    """Format `day` as the day-first label that news history consumers expect, including the trailing space."""
    return F.concat(F.date_format(day, "dd-MM-yyyy"), F.lit(" 00:00:00 "))


def parse_day_label(label: Column) -> Column:
    """Parse a `day_label` string into a date, or null if it is invalid."""
    return parse_date(F.substring_index(label, " ", 1), "dd-MM-yyyy")


def weekdays_after(last: Column, through: Column) -> Column:
    """Return an array of the weekdays (Monday to Friday) after `last`, up to and including `through`."""
    days = F.sequence(last, F.greatest(last, through))
    return F.filter(days, lambda day: (day > last) & (F.weekday(day) < 5))

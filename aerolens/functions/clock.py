"""Time helpers. All of them are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall time as the producer writes it; unpadded fields are accepted.
LOCAL_TIME_PATTERN = "yyyy-M-d H:m:s"
# The padded form used when writing local time back out.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MICROS_PER_SECOND = 1_000_000
WINDOW_SECONDS = 120


def parse_local_time(text: Column) -> Column:
    """Text read as 'yyyy-M-d H:m:s' into TIMESTAMP_NTZ, else NULL.

    ``try_to_timestamp`` only decides validity; the value itself is parsed
    without a time zone so daylight-saving gaps cannot shift it.
    """
    valid = F.try_to_timestamp(text, F.lit(LOCAL_TIME_PATTERN)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(LOCAL_TIME_PATTERN)))


def format_local_time(ts: Column) -> Column:
    """TIMESTAMP_NTZ as 'yyyy-MM-dd HH:mm:ss' text; NULL stays NULL."""
    return F.date_format(ts, LOCAL_TIME_FORMAT)


# Seconds of 0001-01-01 and of the end of 9999, the range of timestamps.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def from_epoch_seconds(seconds: Column) -> Column:
    """Timestamp of a count of seconds; NULL outside the years 1 to 9999."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    return floor_to(ts, seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))

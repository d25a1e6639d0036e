"""Creation times, clinic-local dates and hours, computed from epoch seconds independently of the session time zone."""

import math
import re
from datetime import UTC, date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

CLINIC_UTC_OFFSET = 7 * HOUR
CLINIC_ZONE = timezone(timedelta(seconds=CLINIC_UTC_OFFSET))


def to_epoch_seconds(dt: datetime | None = None) -> int:
    """Convert `dt` (default: now) to whole epoch seconds. Naive datetimes are treated as UTC."""
    dt = dt or datetime.now(UTC)
    return math.floor((dt if dt.tzinfo else dt.replace(tzinfo=UTC)).timestamp())


def parse_day(text: str) -> date:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise ValueError(f"a day must be written as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def local_midnight_epoch(day: str) -> int:
    """Return the start of a YYYY-MM-DD date in the clinic's time zone, as epoch seconds."""
    return to_epoch_seconds(datetime.combine(parse_day(day), time(), CLINIC_ZONE))


def timestamp_literal(epoch_seconds: int) -> Column:
    return timestamp_seconds(lit(epoch_seconds))


def is_object_id(identifier: Column) -> Column:
    """Check for the store's object id format: 24 hex digits starting with the creation time in epoch seconds."""
    return identifier.rlike(r"\A[0-9a-fA-F]{24}\z")


def extract_id_timestamp(identifier: Column) -> Column:
    """Extract the timestamp from an id that is known to be a valid object id."""
    return timestamp_seconds(
        conv(substring(identifier, 1, 8), 16, -10).try_cast("bigint")
    )


def creation_time(identifier: Column) -> Column:
    """Return the timestamp embedded in an object id, or null for imported ids."""
    return when(is_object_id(identifier), extract_id_timestamp(identifier))


def make_object_id(timestamp: Column, serial: Column) -> Column:
    """Build an object id from a timestamp and a 64-bit serial number. Deterministic across task retries."""
    return format_string("%08x%016x", unix_seconds(timestamp), serial.cast("bigint"))


def period_index(timestamp: Column, period_seconds: int, utc_offset: int = 0) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from 1970 in UTC + `utc_offset`."""
    return floor((unix_seconds(timestamp) + utc_offset) / period_seconds)


def hour_start(timestamp: Column) -> Column:
    return timestamp_seconds(period_index(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        period_index(timestamp, DAY, CLINIC_UTC_OFFSET).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as YYYYMMDD_HHMMSS in UTC."""
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    return format_string(
        "%s_%02d%02d%02d",
        date_format(utc_date(timestamp), "yyyyMMdd"),
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )

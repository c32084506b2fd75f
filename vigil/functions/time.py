"""Time ranges and calendar parts computed on epoch milliseconds.

The event table stores ``timestamp`` as epoch milliseconds and its partition
values as zero-padded UTC parts. Working on the integer directly keeps every
result independent of the session time zone and lets range predicates reach
the Parquet scan as plain ``bigint`` comparisons.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# The dashboards count calendar days in the shop's home time zone.
HOME_ZONE = "Asia/Seoul"
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_ms(value: dt.datetime) -> int:
    return int(as_datetime_utc(value).timestamp() * 1000)


def local_day_range(day: dt.date | str, zone: str = HOME_ZONE) -> tuple[int, int]:
    """[start, end) in epoch ms of one calendar day in ``zone``."""
    d = as_date(day)
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(d, dt.time(0), tzinfo=tz)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0), tzinfo=tz)
    return epoch_ms(start), epoch_ms(end)


def utc_dates_between(lo_ms: int, hi_ms: int) -> list[dt.date]:
    """UTC calendar dates touched by the half-open range [lo_ms, hi_ms)."""
    first = dt.datetime.fromtimestamp(lo_ms / 1000, dt.timezone.utc).date()
    last = dt.datetime.fromtimestamp((hi_ms - 1) / 1000, dt.timezone.utc).date()
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a Spark timestamp (an instant; null stays null)."""
    return F.timestamp_millis(ms)


def floor_ms(ms: Column, unit_ms: int) -> Column:
    return F.floor(ms / F.lit(unit_ms)).cast("bigint") * F.lit(unit_ms)


def hour_start(ms: Column) -> Column:
    """The UTC hour containing ``ms`` as a timestamp."""
    return F.timestamp_millis(floor_ms(ms, MS_PER_HOUR))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def local_date(ms: Column, offset_hours: int = 9) -> Column:
    """Calendar date at a fixed UTC offset (Seoul keeps +9 all year)."""
    return utc_date(ms + F.lit(offset_hours * MS_PER_HOUR))


def utc_parts(ms: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour text of epoch milliseconds."""
    d = utc_date(ms)
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return {
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        "hour": F.lpad(hour.cast("string"), 2, "0"),
    }


def timestamp_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)

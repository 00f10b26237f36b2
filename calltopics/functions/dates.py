"""Column functions for integer day keys and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_day_key(key: Column) -> Column:
    """The date a yyyyMMdd integer key names, NULL when it is not a real day.

    Keys such as 20251131 or 20251100 give NULL instead of failing the query.
    """
    text = key.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def is_real_day(key: Column) -> Column:
    """True when the key names a real calendar day; never NULL."""
    return parse_day_key(key).isNotNull()


def weekday_name(day: Column) -> Column:
    """Short English weekday name such as 'Wed'; NULL for a NULL date."""
    return F.date_format(day, "E")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_since_day_start(ts: Column, day: Column) -> Column:
    """Hours from midnight UTC at the start of ``day`` to ``ts``, to the microsecond."""
    start = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(ts) - start) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def month_key(key: Column) -> Column:
    """yyyyMM from a yyyyMMdd key."""
    return (key / F.lit(100)).cast("int")

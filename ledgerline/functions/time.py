"""Time helpers that give UTC answers whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds and a ``Z``."""
    # Parts of a timestamp follow the session's zone, so the text is built from whole microseconds.
    micros = F.unix_micros(ts)
    seconds = F.floor(micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("long")
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        days=F.floor(seconds / 86_400).cast("int"), secs=F.pmod(seconds, F.lit(86_400)).cast("decimal(18,6)")
    )
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"), F.lit("Z"))

"""Time-zone-independent time helpers.

Spark renders and truncates ``TIMESTAMP`` values in the session time zone.
The feeds use fixed clocks instead (UTC for arrival days, UTC+3 for report
times and the movement log), so these helpers go through epoch arithmetic
and ``TIMESTAMP_NTZ`` and give the same answer in any session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

# Offset of the server-local clock the feeds' reports and logs use.
LOCAL_OFFSET = "+03:00"
LOCAL_OFFSET_SECONDS = 3 * 3600


def instant(micros: int | None) -> Column:
    """The ``TIMESTAMP`` of so many microseconds since 1970 in UTC. Times that pass
    through a program travel as such numbers, which no time zone can shift."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def utc_datetime(micros: int) -> _dt.datetime:
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def wall_clock(ts: Column, offset_seconds: int = 0) -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an instant at a fixed offset."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, epoch)


def local_clock(ts: Column) -> Column:
    return wall_clock(ts, LOCAL_OFFSET_SECONDS)


def utc_day(ts: Column) -> Column:
    return F.to_date(wall_clock(ts, 0))


def iso_local(ts: Column) -> Column:
    """ISO text of an instant in server-local time, with its offset."""
    return F.concat(
        F.date_format(local_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit(LOCAL_OFFSET)
    )


def local_stamp(ts: Column) -> Column:
    """``yyyyMMdd_HHmmss`` of an instant in server-local time."""
    return F.date_format(local_clock(ts), "yyyyMMdd_HHmmss")

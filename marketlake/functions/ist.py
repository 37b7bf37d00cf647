"""India-time column functions.

Every stored instant is UTC. India Standard Time is a fixed UTC+05:30 with no
daylight saving, so all conversions are plain arithmetic on epoch micros and do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IST_OFFSET_SECONDS = 19800  # UTC+05:30
DAY_SECONDS = 86400
ARCHIVE_TIME_SUFFIX = ".000000+0530"  # literal tail of archive time text
ARCHIVE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ist_date(ts: Column | str) -> Column:
    """India-time calendar date of an instant."""
    micros = F.unix_micros(_col(ts)) + F.lit(IST_OFFSET_SECONDS * 1_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_SECONDS * 1_000_000)).cast("int"))


# Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def instant(epoch_seconds: Column | str) -> Column:
    """The instant of epoch seconds; NULL outside the years 1 to 9999, which no timestamp text can hold."""
    e = _col(epoch_seconds)
    return F.when(e.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(e))


def ist_wallclock_seconds(epoch_seconds: Column | str) -> Column:
    """India wall-clock time of epoch seconds, as a zone-free timestamp; NULL outside the years 1 to 9999."""
    e = _col(epoch_seconds)
    e = F.when(e.between(FIRST_SECOND, LAST_SECOND - IST_OFFSET_SECONDS), e)
    secs = (e + F.lit(IST_OFFSET_SECONDS)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=secs)


def archive_time_text(epoch_seconds: Column | str) -> Column:
    """Archive text form, e.g. 1704080700 -> '2024-01-01T09:15:00.000000+0530'."""
    wall = ist_wallclock_seconds(epoch_seconds)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(ARCHIVE_TIME_SUFFIX))


def parse_archive_time(text: Column | str) -> Column:
    """Parse archive time text honouring its offset; NULL when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(ARCHIVE_TIME_PATTERN))


def minute_floor(ts: Column | str) -> Column:
    """Cut an instant down to the start of its minute."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def ist_midnight(d: Column | str) -> Column:
    """The instant of 00:00 India time on a calendar date."""
    secs = F.unix_date(_col(d)).cast("bigint") * F.lit(DAY_SECONDS) - F.lit(IST_OFFSET_SECONDS)
    return F.timestamp_seconds(secs)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def ist_yyyymmdd(epoch: Column | str) -> Column:
    """India-time date of epoch seconds as yyyyMMdd text."""
    return F.date_format(ist_date(F.timestamp_seconds(_col(epoch))), "yyyyMMdd")

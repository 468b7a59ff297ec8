"""Event-time text to UTC timestamps.

Accepted layout: ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional
fraction (digits beyond microseconds are dropped) and an optional zone, ``Z``
or ``+hh:mm``/``-hh:mm``; no zone means UTC.  Impossible dates and any other
layout give null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"
_CANONICAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_time(c) -> Column:
    """Parse ISO-8601 text into a timestamp (an instant), or null."""
    text = _col(c)
    # Text that fits the pattern has its parts at fixed places, so one match is enough.
    # The pattern's end also fits before a last line end.
    rest = F.rtrim(F.substring(text, 20, 1 << 30), F.lit("\n\r\x85\u2028\u2029"))
    zone = F.when(F.substring(rest, -6, 1).isin("+", "-"), F.substring(rest, -6, 6)).otherwise("+00:00")
    fraction = F.rpad(F.substring(F.substring_index(F.substring_index(F.substring_index(rest, "Z", 1), "+", 1), "-", 1), 2, 6), 6, "0")
    canonical = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction, zone)
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(canonical, F.lit(_CANONICAL)))


def iso_text(c) -> Column:
    """Render a timestamp as ISO-8601 text in UTC, e.g. 2024-11-05T02:00:00.000000Z."""
    utc_wall = F.to_utc_timestamp(_col(c), F.current_timezone())
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def moment(value) -> Column:
    """A date, time or ISO text as a timestamp column; without a zone it is UTC.

    Times go to Spark as epoch microseconds: a ``datetime`` literal without a
    zone would be read in the zone of the Python process.
    """
    if isinstance(value, _dt.datetime):
        aware = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
        since = aware - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return F.timestamp_micros(F.lit(since // _dt.timedelta(microseconds=1)))
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))

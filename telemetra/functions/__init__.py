"""Column-level functions built only from Spark SQL built-ins."""

from telemetra.functions.calendar import calendar_parts, day_name, hour_of_day, weekday_monday0
from telemetra.functions.bands import noise_band
from telemetra.functions.numeric import numeric
from telemetra.functions.timeparse import iso_text, parse_iso_time
from telemetra.functions.validity import is_valid

__all__ = [
    "calendar_parts", "day_name", "hour_of_day", "weekday_monday0", "noise_band",
    "numeric", "iso_text", "parse_iso_time", "is_valid",
]

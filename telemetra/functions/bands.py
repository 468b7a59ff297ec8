"""Noise bands of a sound level in dB."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names and their upper bounds (exclusive), in dB: below 55 low,
# below 70 moderate, below 85 high, anything louder very high.
BANDS = (("Bajo", 55.0), ("Moderado", 70.0), ("Alto", 85.0))
LOUDEST_BAND = "Muy Alto"


def noise_band(level) -> Column:
    """Band of a numeric level; null stays null."""
    col = F.col(level) if isinstance(level, str) else level
    expr = None
    for name, upper in BANDS:
        expr = F.when(col < upper, name) if expr is None else expr.when(col < upper, name)
    return F.when(col.isNotNull(), expr.otherwise(LOUDEST_BAND))

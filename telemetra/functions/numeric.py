"""Text measures to numbers.

Stored measures are text.  A value counts as a number only when, after
removing surrounding white space, it is a plain decimal with an optional
sign, fraction and exponent (``12``, ``-0.5``, ``.5``, ``1e3``).  Anything
else -- ``NaN``, infinities, hex floats, decimal commas, type suffixes such
as ``1d`` -- is null.  A bare ``try_cast`` would accept several of those, and
one NaN poisons ``avg`` and ``max``, hence the pattern check first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric(c) -> Column:
    """Parse a text column as a double; null when it is not a plain decimal."""
    text = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Exponents such as 1e999 overflow to infinity, which is not a reading.
    return F.when(F.abs(value) < F.lit(float("inf")), value)

"""The ingest's validity rule for a reading's text value.

A value is valid unless it is null, the empty string or the text ``null`` in
any letter case.  Zero, white space and non-numeric text are valid here; they
are only dropped later, when analytics make the value numeric.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(c) -> Column:
    """True when the value is present and not an empty or null marker; never null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isNotNull() & (col != "") & (F.lower(col) != "null"), F.lit(False))

"""telemetra: environmental sensor telemetry on Spark.

Turns CSV exports and JSON topic records from three sensor families (EM310
buried distance sensors, EM500 air quality sensors, WS302 sound level meters)
into validated per-family tables and sparse documents, and computes the
operator and executive analytics over the stored history.  Every operator is a
DataFrame -> DataFrame function built from Spark SQL built-ins, so the same
code runs in batch jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["families", "session"]

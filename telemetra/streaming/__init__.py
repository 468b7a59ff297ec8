"""Structured Streaming: the topic as a stream, replay-safe ingest and running figures.

* ``sources`` -- the topic (Kafka, or a folder of dumped records) and stored
  tables as streams;
* ``ingest`` -- micro-batch ingest into the family tables, documents,
  quarantine and per-batch counts, written so that a replayed batch
  replaces its own output;
* ``aggregates`` -- checkpointed running figures over growing tables;
* ``jobs`` -- runnable jobs that process everything available and return
  the stored result.
"""

"""Readers and writers: CSV exports, stored tables, the topic and the sinks."""

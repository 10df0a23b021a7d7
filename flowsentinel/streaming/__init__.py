"""Structured Streaming variants of ingest and detection.

Every stream keeps its progress in a checkpoint folder, so a stopped
query restarted on the same folders resumes without losing or repeating
input.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer whose output folder is keyed by the batch id, so
a replayed batch overwrites its own earlier attempt.
"""

"""Structured Streaming jobs over raw question and answer files.

Every job reads Parquet files as a stream, keeps its progress in a checkpoint
folder, and runs with ``availableNow``: it processes everything present and
stops, so the same code serves a scheduled catch-up and, with another trigger,
a continuous job. A restart from the checkpoint resumes after the last
committed micro-batch. Sinks are either Spark's exactly-once file sink or
``foreachBatch`` merges that are idempotent, so a replayed batch changes
nothing.
"""

"""Structured Streaming versions of ingest, cleanse and the running metrics.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped: the file source records which files it has read, file sinks
commit each batch once, and ``foreachBatch`` sinks are written to be
idempotent (a replayed batch rewrites the same partitions with the same rows).
"""

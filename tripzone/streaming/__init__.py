"""Structured Streaming versions of the trip ingest, marts and place extract.

Landed files are read as a file stream with a fixed input schema; progress
lives in a checkpoint folder, so a stopped job resumes where it left off.
Append-only outputs use the exactly-once Parquet file sink.  Aggregates keep
their state in the checkpoint and publish each micro-batch's updated keys to
a changelog table (one folder per batch id, rewritten whole if the batch is
replayed); the current table is the latest row per key.
"""

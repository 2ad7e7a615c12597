"""Structured Streaming versions of the discovery, change-extraction and failure-count jobs.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped) and writes through
``foreachBatch`` sinks that are keyed by batch id, so a replayed batch replaces
its own output instead of adding to it. ``run_until_caught_up`` processes all
available input in micro-batches and stops.
"""

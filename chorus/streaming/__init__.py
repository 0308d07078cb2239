"""Structured Streaming versions of the syncs and rollups.

Each stream reads landed or stored Parquet files as they arrive, keeps its
progress and state in a checkpoint folder, and writes through an
idempotent sink, so a replayed micro-batch or a restart after a stop leaves
the same result as one uninterrupted run, whatever the micro-batch split.
"""

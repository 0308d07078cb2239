"""Composite jobs that read, merge and write: the incremental syncs and the daily report."""

"""Structured Streaming versions of the incremental loads.

Every job reads newly landed Parquet files of one feed as a file stream, keeps its progress
and state in a checkpoint folder, and runs until the files present have been processed
(``availableNow``), so it can be scheduled like a batch job and resumed after any stop
without losing or repeating input.
"""

"""Structured Streaming versions of the feed jobs.

Sources are Parquet folders read as file streams.  Stateful aggregates keep
exact distinct sets in the state store (no watermark: late rows are never
dropped); stored tables are written as numbered versions per micro-batch from
``foreachBatch``, so a micro-batch replayed after a restart rewrites the same
version from the same previous one and nothing is applied twice.
"""

"""Structured Streaming jobs for the sales fact, daily revenue, loss alerts and file ingestion.

Duplicates and late sales can arrive at any time, so state cannot be expired with a watermark. It is
stored instead in Parquet tables with one directory per micro-batch. Each batch reads only earlier
directories and overwrites its own, which makes retries after a failure idempotent.
Previous sales and balances are looked up in sorted runs to avoid a full scan per batch.
"""

"""Structured Streaming jobs that consume the stores' files from the landing directory.

Stores send late data, duplicates and corrections weeks after the sale, so no job drops rows based
on a watermark. Per-receipt state is kept in warehouse tables rather than in a state store, which
would grow without bound. Each micro-batch is applied idempotently and its tables are published
atomically, which turns Spark's at-least-once delivery into exactly-once results.

Every job takes ``every``: a trigger interval such as "30 minutes" to keep running, or None to
process all available files and stop. Master tables are only refreshed when a job is restarted.
"""

"""Spark jobs that refresh a merchant summary table from card transactions.

Transactions are filtered and rolled up to one row per merchant, then loaded
into a keyed target by upsert, plain append, date-windowed batches or an
incremental merge that keeps enrichment columns. Around that core: COPY-format
CSV import and export, sandbox snapshots, a month-partitioned read layout,
audit records, profiles of the input and post-load reconciliation.
"""

__version__ = "0.1.0"

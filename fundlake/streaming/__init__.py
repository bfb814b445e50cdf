"""Structured Streaming jobs over arriving extract rows.

Sources are file streams with a declared schema; every job keeps its
progress in a checkpoint folder so a restart neither loses nor repeats
input. Stateless enrichment appends to a file sink (exactly-once through the
sink's commit log). Stateful tables are kept as bucketed Parquet tables:
each micro-batch appends its rows to a bucketed ledger and recomputes only
the buckets it touched, so replaying a batch after a failure rewrites the
same partitions with the same rows."""

"""Structured Streaming jobs that incrementally update output tables.

Corrections can arrive years late and must still be applied, so no job uses a watermark. Small
state (one row per series or per hour) is kept in Spark's state store. State that scales with the
price history is stored in Parquet as a ``KeyedTable``. Results are independent of arrival order
and micro-batch boundaries.
"""

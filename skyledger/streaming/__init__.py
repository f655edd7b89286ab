"""Structured Streaming jobs.

Every load revises days that are months old, and each revised day affects the following 30 rows. No watermark could
close a window or bound a state store without dropping valid rows, so these jobs keep their state in date-partitioned
tables and apply each micro-batch to the affected partitions. Every step is idempotent, which together with Spark's
checkpointing gives exactly-once results across restarts.
"""

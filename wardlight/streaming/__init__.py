"""Structured Streaming jobs that incrementally update stored results as raw files arrive.

Care records can arrive months late and must still be included, so no job uses a watermark. Batch writes are
idempotent, which together with Spark's checkpointing gives exactly-once results across restarts.
"""

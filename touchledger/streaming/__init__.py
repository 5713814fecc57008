"""Structured Streaming jobs that incrementally update stored tables.

A touch can change attribution no matter how late it arrives, so no job uses a watermark. Long-lived state is
persisted in Parquet tables, where historical data costs only storage.
"""

"""Structured Streaming versions of the batch jobs.

Late data is never dropped, so no query uses an event-time watermark. Small, bounded state is kept
in Spark's state store. Unbounded state, such as previously seen IDs, is kept in tables, and each
micro-batch reads only the subset it needs. All sinks are idempotent under batch replay.
"""

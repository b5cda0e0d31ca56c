"""Structured Streaming jobs. Each takes a streaming DataFrame and a `Sink`, and starts a query.

None of them uses a watermark: reports and records may arrive days late and must not be dropped.
"""

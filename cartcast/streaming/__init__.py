"""Structured Streaming jobs that consume the behaviour log.

Rows can arrive weeks late and must not be dropped, so there is no watermark. Without one, Spark's state store would
grow unbounded, so running aggregates are persisted in tables instead.
"""

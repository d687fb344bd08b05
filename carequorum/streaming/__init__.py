"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

None of them sets a watermark: records can arrive months late and must not be dropped. State that
would otherwise grow without bound in Spark's state store is kept in Parquet tables instead, and
each micro-batch reads only the part that it can affect.
"""

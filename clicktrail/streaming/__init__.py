"""Structured Streaming jobs that incrementally update tables as events arrive.

Late events are never dropped, so a watermark cannot bound Spark's state store. Unbounded state is
stored in partitioned tables instead, and each micro-batch rewrites only the affected partitions.
Each job stores its tables and streaming checkpoint in one directory; restart it with the same
directory to resume.
"""

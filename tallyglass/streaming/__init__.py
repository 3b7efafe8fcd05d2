"""Structured Streaming jobs that incrementally update stored results as files arrive.

The feeds deliver duplicates and rows that are weeks late, and every row must count exactly once.
No job therefore sets a watermark: state is retained indefinitely, on disk in RocksDB. A job's
checkpoint and tables share one output folder, and restarting the job on that folder resumes it.
"""

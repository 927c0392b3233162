"""Structured Streaming jobs that incrementally update a table as files arrive in a directory.

None of the jobs uses a watermark, so late data is never dropped.
"""

"""Structured Streaming implementations of the checks.

Watermarks are not used because costs can arrive weeks late and must still be counted. State that
is bounded by the date range is kept in Spark's state store. State that grows with row count, such
as previously seen IDs, is kept in stored tables so it uses no executor memory. Each job keeps its
checkpoint and tables in one directory, and resumes when restarted with the same directory.
"""

"""Batch jobs that run checks, maintain stored tables and enforce quality gates.

Every job is idempotent: rerunning it after an interruption neither loses nor duplicates data.
"""

"""Structured Streaming versions of the jobs.

No query uses a watermark: documents are valid however late they are emailed, so late data must not be dropped.
"""

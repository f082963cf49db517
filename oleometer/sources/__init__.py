"""Readers for raw downloads and stored tables. All schemas are explicit; none are inferred.

Each download is a table row with its content in a binary or string column. An unreadable file
produces a row describing the error instead of failing the job.
"""

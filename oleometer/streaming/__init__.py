"""Structured Streaming jobs that incrementally update tables as downloads arrive.

Revisions must be applied however late they arrive, so there are no watermarks. Each micro-batch is reduced to one
row per key and appended to a stored table. An order-independent rule, such as keeping the highest download id,
merges each key's rows on read. Compaction persists the merged result at the end of a run.
"""

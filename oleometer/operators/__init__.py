"""Generic DataFrame operators, independent of the vegetable oil domain.

Most take `by`, the key columns that identify a series. Operators that sort or collect a series expect at most
one row per date, so series size is bounded by the date range regardless of table size. Pass feeds with duplicate
records through `deduplicate` first, which reduces hot keys before the shuffle. For groups that are not bounded
by a date range, use `sequences`.
"""

"""Domain datasets and analyses, implemented as DataFrame transformations.

Inputs must have NaN and infinite values replaced with null, as returned by `sources.tables.read_table`.
"""

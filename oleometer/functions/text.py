"""Keyword matching and code lookups."""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    create_map,
    lit,
    lower,
    try_element_at,
)

from oleometer.functions.columns import ColumnLike, as_column


def contains_any(text: ColumnLike, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case. Return false for null text."""
    lowercase_text = lower(text)
    has_match = lit(False)
    for keyword in keywords:
        has_match |= contains(lowercase_text, lit(keyword.lower()))
    return coalesce(has_match, lit(False))


def map_codes(code: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Look up a code in `mapping`, whose values may be literals or Columns. Return null for unmapped codes."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), as_column(code)
    )

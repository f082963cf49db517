"""Upserts as a DataFrame transformation that returns the contents of a keyed table after applying a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oleometer.functions.columns import alias_expressions, quote_identifier

OUTCOME = "_outcome"


class RejectedBatchError(ValueError):
    """Raised when a batch cannot be applied. None of its rows were written."""


def require_columns(
    batch: DataFrame, keys: Sequence[str], target_cols: Sequence[str]
) -> None:
    """Reject a batch that is missing a key column or has a column that is not in the target table."""
    if missing := [key for key in keys if key not in batch.columns]:
        raise RejectedBatchError(f"the batch lacks the key columns {missing}")
    if unknown := [column for column in batch.columns if column not in target_cols]:
        raise RejectedBatchError(f"the batch has the unknown columns {unknown}")


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Reject a batch with null or duplicate keys. Triggers a Spark job."""
    has_null = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
    key_counts = batch.groupBy(*keys).agg(*alias_expressions(_rows="count(*)"))
    null_keys, duplicate_keys = key_counts.selectExpr(
        f"count_if({has_null})", "count_if(_rows > 1)"
    ).first()
    if null_keys or duplicate_keys:
        raise RejectedBatchError(
            f"the batch has {null_keys} null and {duplicate_keys} repeated keys in {list(keys)}"
        )


def merge(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version: str | None = None
) -> DataFrame:
    """Upsert a batch with unique keys into `target` and return the result with an `OUTCOME` column.

    New keys are `inserted`, with nulls for columns missing from the batch. Existing keys are `updated` in the columns
    the batch provides, including nulls. All other rows are `kept`, as are rows with a higher `version` than the
    incoming row, which makes the result independent of batch arrival order.
    """
    aliases = {
        column: f"_new_{column}" for column in batch.columns if column not in keys
    }
    types = dict(target.dtypes)
    casts = {
        aliases.get(
            column, column
        ): f"cast({quote_identifier(column)} AS {types[column]})"
        for column in batch.columns
    }
    source = batch.select(*alias_expressions(**casts, _in_batch="true"))
    joined = target.selectExpr("*", "true AS _stored").join(source, list(keys), "full")

    should_apply = "_in_batch"
    if version:
        should_apply += f" AND ({quote_identifier(version)} IS NULL OR {quote_identifier(aliases[version])} >= {quote_identifier(version)})"
    exprs = {column: quote_identifier(column) for column in target.columns}
    exprs |= {
        column: f"if({should_apply}, {quote_identifier(alias)}, {quote_identifier(column)})"
        for column, alias in aliases.items()
    }
    exprs[OUTCOME] = (
        f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN {should_apply} THEN 'updated' ELSE 'kept' END"
    )
    return joined.select(*alias_expressions(**exprs))

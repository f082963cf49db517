"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from oleometer.runtime import materialize, observe_metrics

BROADCAST_BYTES = 32 << 20
_SAMPLE_RESOLUTION = 1 << 48


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared storage, with its row count and an upper bound on its size in bytes."""

    rows: DataFrame
    count: int
    size_bytes: int

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it fits in `BROADCAST_BYTES`. Larger tables use a shuffle join."""
        return broadcast(self.rows) if self.size_bytes <= BROADCAST_BYTES else self.rows


def measure(
    rows: DataFrame, label: str, row_size_expr: str = "64"
) -> MaterializedTable:
    """Write `rows` to shared storage, counting them and summing the SQL expression `row_size_expr` in the same pass."""
    observed_df, observation = observe_metrics(
        rows,
        {"count": "count(*)", "size": f"coalesce(sum(bigint({row_size_expr})), 0)"},
    )
    materialized_df = materialize(observed_df, label)
    return MaterializedTable(
        materialized_df, observation.get["count"], observation.get["size"]
    )


def text_key(text: Column) -> Column:
    """Hash a text to a 16-byte join key. Null is treated as the empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_annotation(
    docs: DataFrame, annotate_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter `docs` by a `condition` on the columns `annotate_fn` derives from `text`, returning the rows unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    return annotate_fn(packed).filter(condition).select("row.*")


def in_sample(value: Column, share: Column | float) -> Column:
    """Return whether a value is in a hash-based sample of fraction `share`. Deterministic across retries."""
    return pmod(xxhash64(value), lit(_SAMPLE_RESOLUTION)) < lit(share) * float(
        _SAMPLE_RESOLUTION
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once where Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimiser cannot inline it into filters and projections."""
    return explode(array(value))


def index_sequence(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )

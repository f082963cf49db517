"""Pairwise correlations between the series in each group, computed by tiled matrix multiplication.

A self-join would produce one row per series pair per day. Instead, each group's series are hash-partitioned
into tiles of bounded size, and each task multiplies the matrices of two tiles. Tasks emit only the final
correlations, and a group with many series is distributed across many tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oleometer.functions.columns import alias_expressions, quote_identifier
from oleometer.runtime import materialize, ship_package_to_executors

SERIES_PER_TILE = 256
# A sum of squared deviations at or below this fraction of the sum of squares indicates catastrophic cancellation.
CANCELLATION = 1e-4


def correlate_members(
    df: DataFrame,
    group_col: str,
    member_col: str,
    time_col: str,
    value_col: str,
    min_days: int,
    series_per_tile: int = SERIES_PER_TILE,
) -> DataFrame:
    """Compute Pearson `correlation` and `day_count` for each member pair in a group with at least `min_days` in common.

    `df` must have one non-null value per group, member and date. The member that sorts first is `<member_col>_a` and
    the other is `<member_col>_b`. The correlation is null if either series is constant over the overlapping days.
    """
    df = materialize(df.select(group_col, member_col, time_col, value_col), "series")
    members = df.select(group_col, member_col).distinct().groupBy(group_col)
    large_groups = members.agg(
        *alias_expressions(tiles=f"int(ceil(count(*) / {series_per_tile:d}))")
    ).where("tiles > 1")
    # Materialize the short list of large groups so Spark has size statistics and can broadcast it.
    tiled = df.join(
        materialize(large_groups, "crowded_groups"), group_col, "left"
    ).select(
        *alias_expressions(
            group=quote_identifier(group_col),
            member=quote_identifier(member_col),
            day=f"unix_date({quote_identifier(time_col)})",
            value=quote_identifier(value_col),
            tile=f"int(pmod(xxhash64({quote_identifier(member_col)}), coalesce(tiles, 1)))",
            other_tile="explode(sequence(0, coalesce(tiles, 1) - 1))",
        )
    )
    tile_pairs = tiled.selectExpr(
        "*", "least(tile, other_tile) AS low", "greatest(tile, other_tile) AS high"
    )

    def correlate_tiles(table: pa.Table) -> pa.Table:
        return _correlate_tiles(table, min_days)

    ship_package_to_executors()
    types = dict(df.dtypes)
    schema = f"group {types[group_col]}, a {types[member_col]}, b {types[member_col]}, day_count bigint, correlation double"
    correlations = (
        tile_pairs.drop("other_tile")
        .groupBy("group", "low", "high")
        .applyInArrow(correlate_tiles, schema)
    )
    return correlations.toDF(
        group_col, f"{member_col}_a", f"{member_col}_b", "day_count", "correlation"
    )


def _correlate_tiles(table: pa.Table, min_days: int) -> pa.Table:
    members = pc.unique(table["member"]).sort()
    member_indices = pc.index_in(table["member"], members).to_numpy()
    days = table["day"].combine_chunks().dictionary_encode()
    values = np.full((len(members), len(days.dictionary)), np.nan)
    values[member_indices, days.indices.to_numpy()] = table["value"].to_numpy()
    tiles = np.empty(len(members), dtype=int)
    tiles[member_indices] = table["tile"].to_numpy()

    present = ~np.isnan(values)
    mask = present.astype(float)
    counts = mask @ mask.T
    # To avoid duplicates, pairs within a tile are emitted only by the task that pairs that tile with itself.
    is_assigned = (tiles[:, None] != tiles) | (table["low"][0] == table["high"][0])
    a, b = np.nonzero(np.triu(is_assigned & (counts >= max(min_days, 1)), 1))

    centred = np.where(present, values - np.nanmean(values, axis=1, keepdims=True), 0.0)
    sums = centred @ mask.T
    squares = centred**2 @ mask.T
    products = centred @ centred.T
    sq_dev_a = squares[a, b] - sums[a, b] ** 2 / counts[a, b]
    sq_dev_b = squares[b, a] - sums[b, a] ** 2 / counts[a, b]
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (
            products[a, b] - sums[a, b] * sums[b, a] / counts[a, b]
        ) / np.sqrt(sq_dev_a * sq_dev_b)

    for pair in np.flatnonzero(
        (sq_dev_a <= CANCELLATION * squares[a, b])
        | (sq_dev_b <= CANCELLATION * squares[b, a])
    ):
        overlap = values[[a[pair], b[pair]]][:, present[a[pair]] & present[b[pair]]]
        correlation[pair] = (
            np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan
        )

    return pa.table(
        {
            "group": pa.repeat(table["group"][0], len(a)),
            "a": members.take(a),
            "b": members.take(b),
            "day_count": counts[a, b].astype(np.int64),
            "correlation": pa.array(np.clip(correlation, -1, 1), from_pandas=True),
        }
    )

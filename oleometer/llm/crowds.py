"""Exact similarity join for shingle sets that share MinHash buckets but are not all near-duplicates.

Boilerplate shared by many texts creates large buckets with few or no true matches, where all-pairs comparison
is infeasible. Prefix and positional filters (Xiao et al., 2008) prune most of these sets without losing matches.
The rest form candidate groups (`family`), which are compared in bounded-size tiles by matrix multiplication.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    desc,
    explode,
    greatest,
    max_by,
    row_number,
    size,
)

from oleometer.llm.components import connected_components
from oleometer.runtime import materialize, ship_package_to_executors

# Target block size. Each tile contains two blocks.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
_COLUMNS_PER_PRODUCT = 2048


def find_remaining_edges(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges to connect every pair of sets whose Jaccard similarity meets the threshold.

    `shingle_sets` has columns `node`, `shingles` and `anchor`. Sets with the same anchor are treated as already connected.
    """
    candidate_groups = connected_components(
        _prefix_filter_edges(shingle_sets, threshold)
    ).withColumnRenamed("root", "family")
    candidates = materialize(shingle_sets.join(candidate_groups, "node"), "families")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sizes, overlaps = _compute_overlaps(tile["shingles"].combine_chunks())
        union_sizes = sizes[:, None] + sizes - overlaps
        roots = _label_components(
            threshold.denominator * overlaps >= threshold.numerator * union_sizes
        )
        return pa.table({"node": nodes, "partner": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    ship_package_to_executors()
    tiles = _replicate_to_tiles(candidates).groupBy("family", "low_block", "high_block")
    return tiles.applyInArrow(find_tile_edges, "node bigint, partner bigint")


def _prefix_filter_edges(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build edges, at most one per set and shingle, that put similar sets with different anchors in one component.

    Shingles are considered rarest first. If a set has `rest` shingles from the first shared one onwards, the overlap
    is at most `rest`, which gives an upper bound (`reach`) on the size of a matching set.
    """
    postings = shingle_sets.select(
        "node",
        "anchor",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    shared_postings = postings.join(
        materialize(frequencies, "shingle_counts"), "shingle"
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = (
        shared_postings.withColumn(
            "rest", row_number().over(frequency_window).cast("bigint")
        )
        .filter(f"rest * {denominator} >= size * {numerator}L")
        .selectExpr(
            "shingle",
            "node",
            "anchor",
            "size",
            f"rest * {numerator + denominator} div {numerator} - size AS reach",
        )
    )
    prefixes = materialize(prefixes, "prefixes")
    bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        max_by("node", "reach").alias("centre"),
        (F.min("anchor") != F.max("anchor")).alias("is_mixed"),
    )
    prefixes_with_bounds = prefixes.join(
        materialize(bounds.filter("is_mixed"), "prefix_limits"), "shingle"
    )
    return prefixes_with_bounds.filter(
        "reach >= least_size AND size <= most_reach"
    ).select("node", "centre")


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to the tiles (block pairs) needed to compare it with the rest of its group.

    Candidates with the group's dominant anchor (`core`) are already connected. They are assigned to the last blocks,
    which are not paired with each other.
    """
    block_load = greatest(
        count("*") / BLOCK_SETS, F.sum(size("shingles")) / BLOCK_SHINGLES
    )
    anchor_loads = candidates.groupBy("family", "anchor").agg(block_load.alias("load"))
    layouts = anchor_loads.groupBy("family").agg(
        max_by("anchor", "load").alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    return (
        candidates.join(
            materialize(layouts.filter("outer_blocks > 0"), "family_layouts"), "family"
        )
        .selectExpr(
            "*",
            "if(anchor = core, outer_blocks + pmod(hash(node), core_blocks), pmod(hash(node), outer_blocks)) AS block",
            "explode(sequence(0, outer_blocks + if(anchor = core, 0, core_blocks) - 1)) AS other",
        )
        .filter("block != other")
        .selectExpr(
            "family",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "node",
            "shingles",
        )
    )


def _compute_overlaps(shingle_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the set sizes and a matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingles = shingle_sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    split_indices = np.flatnonzero(np.diff(columns // _COLUMNS_PER_PRODUCT)) + 1
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk_rows, chunk_columns in zip(
        np.split(rows, split_indices), np.split(columns, split_indices)
    ):
        incidence = np.zeros((len(shingle_sets), _COLUMNS_PER_PRODUCT), np.float32)
        incidence[chunk_rows, chunk_columns % _COLUMNS_PER_PRODUCT] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return sizes, overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start_node in range(len(adjacency)):
        frontier = [start_node] if roots[start_node] < 0 else []
        while len(frontier):
            roots[frontier] = start_node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots

"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Each random projection of the vectors is a sorted array, split into pages. A vector collides with a query in a
projection if its page is within a window centred on the query. Widening the windows searches a larger radius without
another index (virtual rehashing), and a vector is scored exactly once it reaches the collision threshold.

Vectors are partitioned into shards and queries into blocks, and one task searches one shard for one block. Every
vector is therefore indexed, and task memory does not grow with the table. Shards are searched in rounds of increasing
size, and a query's k-th best result so far is the threshold for the next round. This narrows its windows, and a
round returns only a small multiple of k rows per query, however many shards it covers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from oleometer.llm.frames import MaterializedTable, measure
from oleometer.runtime import materialize, ship_package_to_executors

# Window half-width as a multiple of the radius. This value best separates a distance from twice that distance.
HALF_WINDOW = 1.36
# Distances lie between 0 and 2, and the search radius doubles from this value.
INITIAL_RADIUS = 1 / 8
# Page numbers fit in one byte, so SIMD instructions can test dozens of them against a window at once.
PAGES = 256
# Above this limit, each task searches several (shard, block) pairs sequentially.
MAX_TASKS = 100_000
# Each round multiplies the number of searched shards by this factor.
ROUND_GROWTH_FACTOR = 8

_CELL_KEYS = "length", "shard", "block"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the `k`-nearest-neighbour search.

    `miss_rate` is the probability of missing a neighbour as distant as a shard's k-th nearest; closer ones are
    missed less often. More `projections` leave fewer candidates to verify.
    """

    k: int = 20
    projections: int = 96
    miss_rate: float = 0.05
    shard_rows: int = 16_384
    block_queries: int = 8192
    seed: int = 0

    @property
    def collisions_needed(self) -> int:
        """The collision count that a vector within the radius reaches with probability `1 - miss_rate`."""
        prob = 2 * NormalDist().cdf(HALF_WINDOW) - 1
        count_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return min(max(round(count_dist.inv_cdf(self.miss_rate)), 1), self.projections)


class TopKThreshold(NamedTuple):
    """A query's k-th best result so far. A candidate beats it with a higher score, or an equal score and smaller id."""

    score: float
    vec_id: int


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, in double precision,
    and ties go to the smaller id. A query never matches its own id or a vector of a different dimension. Rows are
    skipped if the id is null, or the vector is null, empty, zero or has a null or non-finite component. Rows with
    the same id are deduplicated, keeping the highest score.
    """
    vectors, n_shards = _assign_buckets(
        _materialize_valid_vectors(vectors), "shard", config.shard_rows
    )
    queries, n_blocks = _assign_buckets(
        _materialize_valid_vectors(queries), "block", config.block_queries
    )
    top_k = vectors.limit(0).selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
    )
    for shards in _plan_search_rounds(n_shards):
        kth_best = top_k.filter(col("rank") == config.k)
        thresholds = kth_best.select(
            col("query_id").alias("vec_id"), struct(*TopKThreshold._fields).alias("bar")
        )
        matches = _search_shards(
            vectors,
            shards,
            queries.join(thresholds, "vec_id", "left"),
            range(n_blocks),
            config,
        )
        top_k = materialize(
            _rank_top_k(matches.unionByName(top_k.drop("rank")), config.k), "neighbours"
        )
    return top_k


def _plan_search_rounds(n_shards: int) -> Iterator[range]:
    shards = range(1)
    while shards:
        yield shards
        shards = range(shards.stop, min(shards.stop * ROUND_GROWTH_FACTOR, n_shards))


def _search_shards(
    vectors: DataFrame,
    shards: range,
    queries: DataFrame,
    blocks: range,
    config: SearchConfig,
) -> DataFrame:
    """Return the top vectors in each of the given shards that beat a query's threshold (the `bar` column)."""

    def replicate_and_group(
        df: DataFrame, column: str, bucket_ids: range
    ) -> GroupedData:
        replicated = df.withColumn(
            column, explode(sequence(lit(bucket_ids[0]), lit(bucket_ids[-1])))
        )
        # The search is CPU-heavy per byte, so set the partition count explicitly instead of relying on shuffle size.
        return replicated.repartition(
            min(4 * len(shards) * len(blocks), MAX_TASKS), *_CELL_KEYS
        ).groupBy(*_CELL_KEYS)

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        index = CollisionIndex(
            shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), config
        )
        query_ids = block["vec_id"].to_numpy()
        thresholds = [t and TopKThreshold(**t) for t in block["bar"].to_pylist()]
        ids, scores, _ = zip(
            *map(index.nearest, query_ids, _to_embedding_matrix(block), thresholds)
        )
        return pa.table(
            [
                query_ids.repeat([*map(len, ids)]),
                np.concatenate(ids),
                np.concatenate(scores),
            ],
            _RESULT_SCHEMA,
        )

    ship_package_to_executors()
    shard_vectors = vectors.filter(col("shard").between(shards[0], shards[-1]))
    cells = replicate_and_group(shard_vectors, "block", blocks).cogroup(
        replicate_and_group(queries, "shard", shards)
    )
    return cells.applyInArrow(
        search_cell, "query_id bigint, vec_id bigint, score double"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct ids for each query. Deduplication and ranking share one shuffle."""
    deduped = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class CollisionIndex:
    """An LSH index over the sorted random projections of one shard.

    An extra coordinate maps the vectors onto the unit sphere, where a larger inner product with a query means a
    smaller distance from it (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._search = config
        self._needed = config.collisions_needed
        scaled, self._longest = _scale_by_max_norm(vectors)
        augmented = np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
        )
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (config.projections, augmented.shape[1])
        )
        projected = self._directions @ augmented.T
        order = projected.argsort(axis=1)
        page_size = math.ceil(len(ids) / PAGES)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(self._pages, order, np.arange(len(ids)) // page_size, axis=1)
        self._page_breaks = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )

    def collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the projections in which each vector falls within the query's window for the given radius."""
        first_page = (self._page_breaks < centres - HALF_WINDOW * radius).sum(
            axis=1, dtype=np.uint8, keepdims=True
        )
        last_page = (self._page_breaks <= centres + HALF_WINDOW * radius).sum(
            axis=1, dtype=np.uint8, keepdims=True
        )
        # Pages before the window underflow in uint8 and wrap past its end, so one comparison checks both bounds.
        in_window = self._pages - first_page <= last_page - first_page
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(in_window))
        )

    def nearest(
        self, query_id: int, query: np.ndarray, threshold: TopKThreshold | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top vectors that beat `threshold`, and the number of candidates verified."""
        (unit_query,), query_norm = _scale_by_max_norm(query[None])

        def get_max_radius(threshold: TopKThreshold | None) -> float:
            """Return the distance within which vectors beat `threshold`. The maximum, 2, covers the whole sphere."""
            cosine = threshold.score / self._longest / query_norm if threshold else -1
            return math.sqrt(2 - 2 * min(cosine, 1)) if cosine > -1 else 2

        centres = self._directions[:, :-1] @ unit_query[:, None]
        unverified = self._ids != query_id
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_verified = 0
        # Shards have similar distributions, so start from the radius that earlier shards required.
        radius = (
            max(get_max_radius(threshold), INITIAL_RADIUS)
            if threshold
            else INITIAL_RADIUS
        )
        while True:
            candidates = np.flatnonzero(
                unverified
                & (radius >= 2 or self.collisions(centres, radius) >= self._needed)
            )
            unverified[candidates], n_verified = False, n_verified + len(candidates)
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            if threshold:
                is_better = (new_scores > threshold.score) | (
                    new_scores == threshold.score
                ) & (self._ids[candidates] < threshold.vec_id)
                candidates = candidates[is_better]
                new_scores = new_scores[is_better]
            top_rows, scores = self._top(
                np.append(top_rows, candidates), np.append(scores, new_scores)
            )
            if len(top_rows) == self._search.k:
                threshold = TopKThreshold(scores[-1], self._ids[top_rows[-1]])
            if radius >= get_max_radius(threshold):
                return self._ids[top_rows], scores, n_verified
            radius = min(2 * radius, get_max_radius(threshold))

    def _top(
        self, rows: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows with distinct ids and their scores, in descending score order."""
        order = np.lexsort((self._ids[rows], -scores))
        _, first_indices = np.unique(self._ids[rows[order]], return_index=True)
        top_indices = order[np.sort(first_indices)[: self._search.k]]
        return rows[top_indices], scores[top_indices]


def _materialize_valid_vectors(df: DataFrame) -> MaterializedTable:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduped = valid.select(col("vec_id").cast("bigint"), "embedding").distinct()
    return measure(deduped.withColumn("length", size("embedding")), "vectors")


def _assign_buckets(
    vectors: MaterializedTable, column: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Add a hash bucket id in `column`, with about `bucket_size` rows per bucket. Also return the bucket count."""
    n_buckets = max(1, math.ceil(vectors.count / bucket_size))
    return (
        vectors.rows.withColumn(
            column, pmod(xxhash64("vec_id", "embedding"), lit(n_buckets)).cast("int")
        ),
        n_buckets,
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _scale_by_max_norm(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors divided by their maximum L2 norm, and that norm. Scaling in two steps avoids overflow."""
    max_abs = np.abs(vectors).max()
    vectors = vectors / max_abs
    max_norm = np.linalg.norm(vectors, axis=1).max()
    return vectors / max_norm, max_abs * max_norm

"""Near-duplicate detection on word shingles, using MinHash with tensored banding.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Half keys unique to one node are dropped, and the remaining left-right pairs form the bucket keys.
3. Each bucket has a hub, its most representative member. Each node is compared with its top-ranked hub on full sets.
4. If that leaves a bucket's members disconnected, `crowds` finds their remaining edges exactly.

No step enumerates all pairs in a bucket or collects a bucket into one task, and only candidate texts are read twice.
Aggregates are materialized before being joined back, because Spark only splits skewed keys in a join of plain scans.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from oleometer.llm.components import connected_components
from oleometer.llm.crowds import find_remaining_edges
from oleometer.llm.frames import measure, text_key, unique_column_name
from oleometer.llm.minhash import Banding, with_shingles, with_sketch
from oleometer.runtime import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two texts match if their shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words has
    one shingle. `miss_rate` is the probability that a pair exactly at the threshold shares no bucket; it falls
    steeply for more similar pairs. Raising `half_width`, the number of minhashes per half key, gives fewer false
    positive candidates but more hash tables.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-4
    half_width: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def banding(self) -> Banding:
        return Banding.for_threshold(self.threshold, self.miss_rate, self.half_width)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component, and `kept` is true if it equals the row's
    `doc_id`. A `text` that is null or has no words matches nothing. Each row is matched on its own text, so
    duplicate rows produce duplicate results. A null `doc_id` is used as the component id only if the component has
    no other id. Other columns are ignored.
    """
    return _assign_components(docs, config).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each group, with all its columns.

    Exactly one row is kept per group, even with duplicate rows or null ids. Rows without words belong to no group
    and are all kept.
    """
    grouped = (
        _assign_components(docs, config)
        .filter("n_shingles > 0")
        .groupBy("root", "doc_id", "text_key")
    )
    members = materialize(grouped.agg(count("*").alias("repeats")), "groups")
    sort_key = struct(
        col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_key", "repeats"
    )
    groups = members.groupBy("root").agg(
        F.min(sort_key).alias("winner"), F.sum("repeats").alias("rows")
    )
    survivors = materialize(groups.filter("rows > 1"), "winners")

    join_key = unique_column_name(docs, "text_key")
    survivor_col = unique_column_name(docs, "winner")
    lookup = members.join(survivors, "root").select("text_key", "winner").distinct()
    ties = survivors.filter("winner.repeats > 1").select("winner.text_key", "winner")
    lookup, ties = (
        measure(df.toDF(join_key, survivor_col), "contested_texts", "104")
        for df in (lookup, ties)
    )

    keyed = docs.withColumn(join_key, text_key(col("text")))
    survivor = col(survivor_col)
    is_survivor = col("doc_id").eqNullSafe(survivor["doc_id"]) & (
        col(join_key) == survivor["text_key"]
    )
    deduped = keyed.join(lookup.join_side(), join_key, "left").filter(
        survivor.isNull() | is_survivor & (survivor["repeats"] == 1)
    )
    # Only survivors that tie with another row on both id and text need a second pass to deduplicate them.
    if ties.count:
        deduped = deduped.union(
            keyed.join(ties.join_side(), join_key)
            .filter(is_survivor)
            .dropDuplicates([join_key])
        )
    return deduped.drop(join_key, survivor_col)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row its `component_id` and its component's `root` node, which is null for rows without words."""
    texts = docs.select("doc_id", "text", text_key(col("text")).alias("text_key"))
    sketches = materialize(
        with_sketch(texts, config.shingle_words, config.banding).drop("text"),
        "sketches",
    )
    grouped = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = grouped.agg(
        F.min("doc_id").alias("first_id"),
        *(first(c).alias(c) for c in ("text_key", "halves")),
    )
    # Node ids are nondeterministic, so materialize them before anything depends on them.
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    roots = connected_components(_find_verified_edges(texts, nodes, config))
    members = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "first_id", "coalesce(root, node) AS root"
    )
    min_ids = (
        nodes.join(roots, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("least_id"))
    )
    labelled = members.join(materialize(min_ids, "component_ids"), "root", "left")
    # Rows without words share a fingerprint that matches no node.
    return sketches.join(labelled, "fingerprint", "left").selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "root",
        "coalesce(least_id, first_id, doc_id) AS component_id",
    )


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges that connect all similar nodes sharing a bucket."""
    star_edges = materialize(_bucket_star_edges(nodes, config.banding), "spokes")
    candidate_keys = measure(
        nodes.join(star_edges, "node", "left_semi").select("text_key", "node"),
        "candidates",
    )
    candidates = (
        texts.join(candidate_keys.join_side(), "text_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        with_shingles(candidates, config.shingle_words).drop("text"), "shingle_sets"
    )

    best_hubs = (
        star_edges.groupBy("node")
        .agg(max_by("hub", "hub_rank").alias("hub"))
        .filter("node != hub")
    )
    pairs = best_hubs.join(shingle_sets, "node").join(
        shingle_sets.toDF("hub", "hub_shingles"), "hub"
    )
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    overlap = "size(array_intersect(shingles, hub_shingles))"
    total_size = "(size(shingles) + size(hub_shingles))"
    verified = pairs.filter(
        f"{numerator + denominator}L * {overlap} >= {numerator}L * {total_size}"
    )
    anchors = materialize(verified.selectExpr("node", "hub AS anchor"), "anchors")

    anchored = star_edges.join(anchors, "node", "left").selectExpr(
        "node", "hub", "coalesce(anchor, node) AS anchor"
    )
    mixed_hubs = (
        anchored.groupBy("hub")
        .agg((F.min("anchor") != F.max("anchor")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = (
        anchored.join(materialize(mixed_hubs, "mixed_hubs"), "hub")
        .select("node", "anchor")
        .distinct()
    )
    unresolved_sets = materialize(shingle_sets.join(unresolved, "node"), "crowd")
    return anchors.union(find_remaining_edges(unresolved_sets, config.exact_threshold))


def _bucket_star_edges(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Pair each `node` with the `hub` and `hub_rank` of every bucket it shares. A node may be its own hub."""
    half_keys = nodes.select("node", posexplode("halves").alias("slot", "half"))
    half_counts = materialize(
        half_keys.groupBy("half").count().filter("count > 1"), "half_counts"
    )
    is_left = col("slot") < banding.size
    shared_halves = (
        half_keys.join(half_counts, "half")
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            # Among edited copies, the original has the most frequent half keys. The hash term only breaks ties.
            (F.sum("count") + F.hash("node") / 2.0**32).alias("rank"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    node_buckets = (
        materialize(shared_halves, "shared_halves")
        .select("node", "rank", "rights", explode("lefts").alias("left"))
        .select("node", "rank", "left", explode("rights").alias("right"))
        .select("node", "rank", xxhash64("left", "right").alias("bucket"))
    )
    hubs = node_buckets.groupBy("bucket").agg(
        max_by("node", "rank").alias("hub"),
        F.max("rank").alias("hub_rank"),
        count("*").alias("members"),
    )
    hubs = materialize(hubs.filter("members > 1").drop("members"), "hubs")
    return (
        node_buckets.join(hubs, "bucket").select("node", "hub", "hub_rank").distinct()
    )

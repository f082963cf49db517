"""Detect benchmark items in documents with a size-partitioned MinHash containment search, using only Spark SQL.

A short item has very low Jaccard similarity with a long document that contains it, so no single sketch length suits
all pairs. As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned by shingle count, and the
sketch length for a pair of partitions is derived from their size bounds. A sketch holds a set's smallest hashes
(bottom-k MinHash). Pairs with overlapping sketches are verified against their exact shingle sets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from oleometer.llm.frames import (
    MaterializedTable,
    evaluate_once,
    let,
    measure,
    index_sequence,
    text_key,
    unique_column_name,
)
from oleometer.runtime import materialize

# Ratio of a partition's upper size bound to its lower size bound.
PARTITION_RATIO = 2**0.25
# Shingles in more than this many items are treated as boilerplate, such as the opening of a multiple-choice question.
STOCK_ITEMS = 8


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a document must contain at least a `threshold` fraction of an item's distinct shingles.

    Words are lowercased alphanumeric runs, so matching ignores case, punctuation and whitespace. A text with fewer
    than `shingle_words` words forms a single shingle, so such an item only matches a document with exactly those words.
    `miss_rate` is the approximate false negative rate of the sketch search for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def shared_needed(self, item_size: Column) -> Column:
        """Return the minimum number of an item's shingles that a document must contain to match."""
        return ceil(F.round(item_size * self.threshold, 9))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` matched against each full `text`, and their maximum `containment`.

    `benchmark` has columns `item_id` and `text`. Clean documents get false, an empty array and 0. Texts that are null
    or have no words never match, on either side. Duplicate documents each get the same result, duplicate items are
    listed once, and an item with a null id flags a document without being listed. Other columns pass through unless
    an output column has the same name.
    """
    key_col = unique_column_name(docs, "text_key")
    leak_col = unique_column_name(docs, "leak")
    leaks = (
        _find_contaminated_texts(docs, benchmark, rule)
        .join_side()
        .toDF(key_col, leak_col)
    )
    output_cols = {
        "contaminated": col(leak_col).isNotNull(),
        "item_ids": coalesce(col(leak_col)["item_ids"], array()),
        "containment": coalesce(col(leak_col)["containment"], lit(0.0)),
    }
    return (
        docs.withColumn(key_col, text_key(col("text")))
        .join(leaks, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, leak_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag, leaving the remaining rows unchanged."""
    key_col = unique_column_name(docs, "text_key")
    leaks = (
        _find_contaminated_texts(docs, benchmark, rule)
        .join_side()
        .select(col("text_key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, text_key(col("text")))
        .join(leaks, key_col, "left_anti")
        .drop(key_col)
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> MaterializedTable:
    """Return the `text_key` and `leak` struct of each distinct contaminated text. Duplicate texts are verified once."""
    texts = docs.select("text", text_key(col("text")).alias("text_key"))
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item_key", text_key(col("text")))
    )
    candidates = (
        find_candidate_pairs(texts, items, rule)
        .groupBy("text_key")
        .agg(collect_set("item_key").alias("keys"))
    )
    # Deduplicate on a surrogate key. Deduplicating on the join key would prevent Spark from splitting skewed keys.
    candidates_with_id = candidates.withColumn(
        "suspect_no", monotonically_increasing_id()
    )
    candidates = measure(candidates_with_id, "leak_candidates", "64 + 24 * size(keys)")

    shingles = _distinct_shingles(rule, partial(concat_ws, " "))
    item_size_expr = (
        "aggregate(wanted, 64L, (total, shingle) -> total + octet_length(shingle) + 16)"
    )
    item_shingles = measure(
        items.select("item_id", "item_key", shingles.alias("wanted")),
        "benchmark_items",
        item_size_expr,
    )
    candidate_texts = texts.join(candidates.join_side(), "text_key").dropDuplicates(
        ["suspect_no"]
    )
    pairs = candidate_texts.select(
        "text_key", "keys", shingles.alias("held")
    ).withColumn("item_key", explode("keys"))
    overlap = size(array_intersect("held", "wanted"))
    item_size = size("wanted")
    matches = pairs.join(item_shingles.join_side(), "item_key").filter(
        overlap >= rule.shared_needed(item_size)
    )
    leak = struct(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(overlap / item_size).alias("containment"),
    )
    return measure(
        matches.groupBy("text_key").agg(leak.alias("leak")),
        "leaks",
        "80 + 16 * size(leak.item_ids)",
    )


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return a (`text_key`, `item_key`) candidate pair for each hash shared by the sketches of their `text` columns."""
    index = measure(_build_item_sketches(items, rule), "benchmark_index")
    max_depth = index.rows.agg(F.max("depth")).first()[0] or 0.0
    sketch = F.slice("hashes", 1, ceil(col("most") * max_depth).cast("int"))
    sketches = _with_size_partitions(texts, rule).select(
        "text_key", "most", posexplode(sketch).alias("rank", "hash")
    )
    hash_matches = sketches.join(index.join_side(), "hash").filter(
        col("rank") < col("most") * col("depth")
    )
    return hash_matches.select("text_key", "item_key")


def _build_item_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return each `hash` in an item's sketch with its `depth`, the fraction of a document's sorted hashes to probe.

    The sketch has one more hash than a match may be missing from the partition's largest item, so it always includes
    the first shared hash. That hash is the minimum of at least `min_overlap` uniform values, so it falls outside the
    first `depth` fraction of the document's hashes with probability at most `(1 - depth) ** min_overlap`.

    Boilerplate shingles rank last; otherwise a document containing one would be a candidate for every item sharing it.
    They do not count towards `min_overlap`, which increases the search depth enough to preserve recall.
    """
    hashed_items = _with_size_partitions(items.dropDuplicates(["item_key"]), rule)
    postings = materialize(
        hashed_items.select(
            "item_key", "least", "most", explode("hashes").alias("hash")
        ),
        "item_hashes",
    )
    frequencies = postings.groupBy("hash").agg(count("*").alias("uses"))
    boilerplate = measure(
        frequencies.filter(col("uses") > STOCK_ITEMS), "stock_phrases"
    )

    item_window = Window.partitionBy("item_key")
    hash_rank = row_number().over(item_window.orderBy(asc_nulls_first("uses"), "hash"))
    min_overlap = greatest(
        rule.shared_needed(col("least")) - count("uses").over(item_window), lit(1)
    )
    depth = 1 - F.pow(lit(rule.miss_rate), 1 / min_overlap)
    ranked = postings.join(boilerplate.join_side(), "hash", "left").withColumns(
        {"place": hash_rank, "depth": depth}
    )
    max_missing = col("most") - rule.shared_needed(col("most"))
    return ranked.filter(col("place") <= max_missing + 1).select(
        "item_key", "depth", "hash"
    )


def _with_size_partitions(df: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Add each text's sorted shingle `hashes` and its partition's lower (`least`) and upper (`most`) size bounds."""
    hashed = df.withColumn(
        "hashes", evaluate_once(sort_array(_distinct_shingles(rule, xxhash64)))
    )
    partition = floor(log(PARTITION_RATIO, greatest(size("hashes"), lit(1))))
    bounds = floor(F.pow(PARTITION_RATIO, partition)), ceil(
        F.pow(PARTITION_RATIO, partition + 1)
    )
    return hashed.withColumns({"least": bounds[0], "most": bounds[1]})


def _distinct_shingles(
    rule: ContainmentRule, combine_fn: Callable[..., Column]
) -> Column:
    """Return the distinct shingles of the `text` column. `combine_fn` builds each from its words and must skip nulls."""

    def build_shingles(words: Column) -> Column:
        num_shingles = greatest(
            size(words) - rule.shingle_words + 1, least(size(words), lit(1))
        )
        offsets = range(rule.shingle_words)
        return transform(
            index_sequence(num_shingles),
            lambda i: combine_fn(*(get(words, i + offset) for offset in offsets)),
        )

    text = lower(coalesce(col("text"), lit("")))
    return array_distinct(
        let(array_remove(split(text, r"[^\p{L}\p{N}\p{M}]+"), ""), build_shingles)
    )

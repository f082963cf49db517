"""Queries that apply each corpus operator to its input table, given a Spark session and a data directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text), `pages`
(page_id, url, html), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from oleometer.llm import (
    chat,
    decontamination,
    language_id,
    language_model,
    licences,
    pieces,
    quality,
    warc,
)
from oleometer.llm.frames import in_sample, measure
from oleometer.llm.lattice import Vocabulary
from oleometer.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from oleometer.llm.neighbours import SearchConfig, nearest_neighbours
from oleometer.runtime import new_scratch_path, repartition_small_scan
from oleometer.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with all of its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, deduplicate payloads of at least 1,000 bytes, and return the resulting records."""
    crawl_dir = new_scratch_path(spark, "crawl")
    deduplicated_dir = new_scratch_path(spark, "deduplicated_crawl")
    warc.write_pages(read(spark, data_dir, "pages"), crawl_dir)
    warc.deduplicate(spark, crawl_dir, deduplicated_dir, least_bytes=1000)
    captures = warc.resolve_revisits(warc.read_captures(spark, deduplicated_dir))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and maximum coverage. Base columns cover only family name matches."""
    scanned = licences.scan_licences(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    all_matches = col("licences")
    family_matches = F.filter(all_matches, lambda match: match["kind"] == "family")

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["coverage"]), lit(0.0)).alias("score"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece encoding of each document and report whether it round-trips to the original text."""
    return pieces.encode(_read_texts(spark, data_dir), Vocabulary()).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts with a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the documents."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(10, 0)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = lit(model.head.n_tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contamination(
        docs, read(spark, data_dir, "benchmark")
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    held_out = in_fold(4, 2)
    profiles = language_id.fit(
        read(spark, data_dir, "documents").filter(~held_out), Vocabulary()
    )
    predictions = language_id.identify_language(_read_texts(spark, data_dir), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), SearchConfig(k=20)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the corpus with those labelled good as positives."""
    held_out = in_fold(3, 1)
    train_docs = read(spark, data_dir, "documents").filter(~held_out)
    model = quality.fit(
        labelled_good(train_docs, read(spark, data_dir, "labels")), train_docs
    )
    scored = quality.classify(_read_texts(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def labelled_good(
    docs: DataFrame, labels: DataFrame, *, most_labels: int = 1_000_000
) -> DataFrame:
    """Return the positive training examples: documents that have a label with `quality` 1.

    Labels are downsampled by id hash to at most roughly `most_labels`. The sample is small enough to broadcast,
    which avoids shuffling the document text.
    """
    positive_ids = labels.filter("quality = 1").select("doc_id")
    sampled_ids = positive_ids.filter(
        in_sample(col("doc_id"), most_labels / max(positive_ids.count(), 1))
    )
    return docs.join(
        measure(sampled_ids, "good_ids", "16").join_side(), "doc_id", "left_semi"
    )


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations with plain-text turns as training examples."""
    return chat.format_conversations(
        conversations.withColumn("parts", chat.text_parts(col("text")))
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the text selected by the loss mask, both parsed from the output."""
    formatted = col("formatted")
    parsed = chat_examples(conversations).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_masked_text(formatted, col("loss_mask")).alias("trained"),
        length(formatted).cast("bigint").alias("formatted_chars"),
        "content_tokens",
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "content_tokens",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )

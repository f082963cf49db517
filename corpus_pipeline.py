"""From raw documents to training tokens: filter by quality and language, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. Models are fitted on the
stage's own input. Every stage except the last preserves the input schema, including any extra columns,
and empty input produces empty output.

    spark-submit --py-files oleometer.zip corpus_pipeline.py --data DATA --output TOKENS
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oleometer.llm import language_id, pieces, quality
from oleometer.llm.decontamination import drop_contaminated
from oleometer.llm.lattice import Vocabulary
from oleometer.llm.near_duplicates import drop_near_duplicates
from oleometer.llm.queries import labelled_good, read
from oleometer.runtime import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on those labelled good. Keep all if none are so labelled."""
    return quality.drop_low_quality(
        docs, quality.fit(labelled_good(docs, read(spark, data_dir, "labels")), docs)
    )


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or does not clearly match any corpus language."""
    return language_id.drop_unidentified(docs, language_id.fit(docs, Vocabulary()))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per group of duplicate rows, exact copies and near duplicates (similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def tokenize_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace text with sampled SentencePiece ids, verified by a round-trip decode. Null text yields null ids."""
    return pieces.encode(docs, Vocabulary()).drop("text")


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("encoding", tokenize_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result as Parquet in the shared directory."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the encoded documents as Parquet",
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Language identification using a per-language unigram model over SentencePiece pieces.

The vocabulary is fixed; only the piece probabilities are estimated, using expectation maximisation (EM). The
forward algorithm marginalises a text's likelihood over all segmentations, so each language can favour a different
segmentation of the same word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
)

from oleometer.llm.arrays import Words, from_bytes, offsets_to_row_indices, to_bytes
from oleometer.llm.batches import Columns, add_columns, map_slices
from oleometer.llm.frames import in_sample, filter_by_annotation
from oleometer.llm.lattice import Lattice, Vocabulary
from oleometer.runtime import materialize

UNDETERMINED = "und"
# Limits the model size: it is shipped to every task and takes about 0.25 MB per language.
MAX_LANGUAGES = 512
# Interpolation weight of the cross-language background distribution, so unseen pieces never get zero probability.
BACKGROUND_SHARE = 0.01

_LETTER = r"\p{L}"
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log priors (from document counts) and piece log-probabilities (one row per language)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def fit(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageProfiles:
    """Fit language profiles on the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Priors are computed from all remaining rows. Piece probabilities are estimated from a hash-based sample of up to
    roughly `texts_per_language` distinct texts per language. Word counts stay distributed; each iteration collects
    only one value per language and piece to the driver.
    """
    df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    df = df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    stats_df = df.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    lang_stats = sorted(stats_df.take(MAX_LANGUAGES + 1))
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [stats.lang for stats in lang_stats]
    n_pieces = len(vocabulary.log_probs)
    log_probs = np.full((len(languages), n_pieces), -np.log(n_pieces))
    if languages:
        lang_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
        fraction = get(
            lit([texts_per_language / stats.texts for stats in lang_stats]), lang_id
        )
        sample_df = (
            df.filter(in_sample(col("text"), fraction))
            .select(lang_id.alias("language"), "text")
            .distinct()
        )
        counts_df = map_slices(
            sample_df, _count_words, "language int, word string, n bigint"
        )
        counts_df = materialize(
            counts_df.groupBy("language", "word").agg(F.sum("n").alias("n")),
            "language_words",
        )
        for _ in range(iterations):
            log_probs = _m_step(_e_step(counts_df, vocabulary, log_probs))
    doc_counts = np.array([stats.rows for stats in lang_stats])
    return LanguageProfiles(
        vocabulary, languages, np.log(doc_counts / doc_counts.sum()), log_probs
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

    Texts that are null or contain no letters get `und` and 0, as do all texts if `profiles` has no languages. Ties
    are broken by language name, ascending. Existing columns are preserved unless they share an output column's name.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        if not profiles.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = log_likelihoods(texts, profiles) + profiles.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        preds = pa.array(profiles.languages).take(log_joint.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, preds, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0),
        }

    return add_columns(
        docs, predict_batch, "lang_pred string, score double", make_valid_utf8("text")
    )


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose predicted language has a probability of at least `min_score`.

    If `profiles` has no languages, texts cannot be scored, so only those without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(_LETTER))
    return filter_by_annotation(
        docs,
        lambda texts: identify_language(texts, profiles),
        col("score") >= min_score,
    )


def log_likelihoods(texts: pa.Array, profiles: LanguageProfiles) -> np.ndarray:
    """Return the log-likelihood of each text's words under each language, with shape (n_texts, n_languages)."""
    words = _tokenize(texts)
    lattice = Lattice(profiles.vocabulary, words.distinct)
    text_indices = offsets_to_row_indices(words.offsets)
    word_scores = (lattice.log_marginals(log_probs) for log_probs in profiles.log_probs)
    return np.column_stack(
        [
            np.bincount(text_indices, scores[words.codes], len(texts))
            for scores in word_scores
        ]
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split into lower-case words, dropping ASCII digits and punctuation and prefixing a space to mark word starts."""
    data, offsets = to_bytes(texts)
    words = Words.split(
        from_bytes(_LETTER_BYTE_TABLE[data], offsets).view(pa.large_string())
    )
    return Words(
        pc.binary_replace_slice(pc.utf8_lower(words.distinct), 0, 0, " "),
        words.codes,
        words.offsets,
    )


def _count_words(lang_ids: pa.Array, texts: pa.Array) -> Columns:
    words = _tokenize(texts)
    word_lang_ids = np.repeat(lang_ids.to_numpy(), np.diff(words.offsets))
    pairs, counts = np.unique(
        words.codes.astype(np.int64) * MAX_LANGUAGES + word_lang_ids, return_counts=True
    )
    return {
        "language": pairs % MAX_LANGUAGES,
        "word": words.distinct.take(pairs // MAX_LANGUAGES),
        "n": counts,
    }


def _e_step(
    counts_df: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts from each language's word counts, with shape (n_languages, n_pieces)."""

    def compute_expected_counts(
        lang_ids: pa.Array, words: pa.Array, counts: pa.Array
    ) -> Columns:
        piece_counts = np.zeros(log_probs.shape)
        for lang_id in lang_ids.unique().to_pylist():
            mask = pc.equal(lang_ids, lang_id)
            lattice = Lattice(vocabulary, words.filter(mask))
            piece_counts[lang_id] = lattice.expected_counts(
                log_probs[lang_id], counts.filter(mask).to_numpy()
            )
        return {
            "cell": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    partial_df = map_slices(
        counts_df, compute_expected_counts, "cell bigint, uses double"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)


def _m_step(piece_counts: np.ndarray) -> np.ndarray:
    lang_probs = piece_counts / np.maximum(piece_counts.sum(axis=1, keepdims=True), 1)
    background = (lang_probs.mean(axis=0) + 1 / piece_counts.shape[1]) / 2
    smoothed = (1 - BACKGROUND_SHARE) * lang_probs + BACKGROUND_SHARE * background
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Unlabelled text is a mixture of positive (high-quality) text, in proportion `prior`, and negative text. The negative
risk is therefore the risk on unlabelled text minus `prior` times that on positive text. The model minimises the total
risk while keeping this estimate non-negative, which prevents overfitting (Kiryo et al., 2017).
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, coalesce, col, lit, xxhash64

from oleometer.llm.arrays import (
    Words,
    hash_strings,
    offsets_to_row_indices,
    to_bytes,
    to_list_array,
)
from oleometer.llm.batches import Columns, add_columns
from oleometer.llm.frames import in_sample, filter_by_annotation

BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
)
WORD_BUCKETS = 512
MAX_WORD_LENGTH = 16
MAX_REPEAT_GAP = 7
SHORT_TEXT_WORDS = (2, 4, 8, 16, 32)
N_FEATURES = (
    len(BYTE_CLASSES)
    + 256
    + WORD_BUCKETS
    + MAX_WORD_LENGTH
    + MAX_REPEAT_GAP
    + 1
    + len(SHORT_TEXT_WORDS)
)
# Down-weight individual byte and word features, which mostly reflect a text's language and topic.
FINE_WEIGHT = 0.5
# Class prior for the auxiliary models that only rank texts during prior estimation.
INITIAL_PRIOR = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `text_features`, and the positive class prior it assumed for the unlabelled data."""

    weights: np.ndarray
    bias: float
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.einsum("ij,j->i", features, self.weights.astype(np.float64)) + self.bias
        )


def fit(
    trusted: DataFrame,
    unlabelled: DataFrame,
    *,
    prior: float | None = None,
    sample_rows: int = 5000
) -> QualityModel:
    """Fit a model on the `text` of trusted (positive) documents and an unlabelled corpus.

    Spark samples at most `sample_rows` distinct texts from each input by hash and extracts fixed-size features to
    train on. If `prior` is not given, it is estimated from the same samples. A null text is treated as empty. If
    either input is empty, training is skipped and every text scores 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    x_pos = _sample_features(trusted, sample_rows)
    x_unl = _sample_features(unlabelled, sample_rows)
    if not len(x_pos) or not len(x_unl):
        return QualityModel(np.zeros(N_FEATURES), 0.0, prior or 0.5)
    return minimise_risk(x_pos, x_unl, prior or estimate_prior(x_pos, x_unl))


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is high quality, and `predicted`: 1 if score >= 0.5, else 0.

    A null text is treated as empty, and identical texts get the same score. Other columns pass through, unless they
    share a name with an output column.
    """

    def classify_batch(texts: pa.Array) -> Columns:
        scores = model.probabilities(text_features(texts))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return add_columns(docs, classify_batch, "score double, predicted int", col("text"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `classify` predicts to be high quality."""
    return filter_by_annotation(
        docs, lambda texts: classify(texts, model), col("predicted") == 1
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute per-text distributions of byte classes, bytes, hashed words, word lengths and word repeat gaps.

    Taking square roots of the frequencies gives each distribution the same L2 norm and upweights rare values. The
    final features encode the text's approximate word count, so the model can allow for noisy short-text frequencies.
    """
    data, offsets = to_bytes(texts)
    words = Words.split(texts)
    text_indices = offsets_to_row_indices(words.offsets)
    buckets = (hash_strings(words.distinct) % WORD_BUCKETS).astype(np.int64)
    lengths = (
        np.minimum(pc.binary_length(words.distinct).to_numpy(), MAX_WORD_LENGTH) - 1
    )
    keys = text_indices * len(words.distinct) + words.codes
    gaps = np.zeros(len(words.codes), np.int64)
    for gap in range(MAX_REPEAT_GAP, 0, -1):
        gaps[gap:][keys[gap:] == keys[:-gap]] = gap

    def build_histograms(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(rows * n_bins + bins, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )

    def sqrt_normalise(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    byte_counts = build_histograms(offsets_to_row_indices(offsets), data, 256)
    return np.hstack(
        (
            sqrt_normalise(
                np.column_stack(
                    [byte_counts[:, list(chars)].sum(axis=1) for chars in BYTE_CLASSES]
                )
            ),
            FINE_WEIGHT * sqrt_normalise(byte_counts),
            FINE_WEIGHT
            * sqrt_normalise(
                build_histograms(text_indices, buckets[words.codes], WORD_BUCKETS)
            ),
            sqrt_normalise(
                build_histograms(text_indices, lengths[words.codes], MAX_WORD_LENGTH)
            ),
            sqrt_normalise(build_histograms(text_indices, gaps, MAX_REPEAT_GAP + 1)),
            np.diff(words.offsets)[:, None] < SHORT_TEXT_WORDS,
        )
    )


def minimise_risk(
    x_pos: np.ndarray,
    x_unl: np.ndarray,
    prior: float,
    *,
    steps: int = 300,
    max_grad_norm: float = 0.1,
    weight_decay: float = 2e-3
) -> QualityModel:
    """Minimise the non-negative PU risk of a linear model by gradient descent with momentum.

    `x_pos` and `x_unl` are the positive and unlabelled feature matrices. False positives incur the bounded sigmoid
    loss, which keeps the difference of the two sample means stable. False negatives incur the logistic loss, so
    that no trusted text is ignored as an outlier.
    """
    mean = x_unl.mean(axis=0)
    x_pos, x_unl = (
        np.column_stack((x - mean, np.ones(len(x), np.float32))) for x in (x_pos, x_unl)
    )
    weights, velocity = np.zeros((2, x_pos.shape[1]), np.float32)
    for _ in range(steps):
        pos_probs = _sigmoid(x_pos @ weights)
        unl_probs = _sigmoid(x_unl @ weights)
        include_neg_risk = unl_probs.mean() > prior * pos_probs.mean()
        pos_grads = -prior * (1 - pos_probs) * (1 + include_neg_risk * pos_probs)
        unl_grads = include_neg_risk * unl_probs * (1 - unl_probs)
        gradient = pos_grads @ x_pos / len(x_pos) + unl_grads @ x_unl / len(x_unl)
        # Normalise the risk by the minority class prior, so that weight decay does not dominate when a class is rare.
        gradient = gradient / max(min(prior, 1 - prior), 0.05) + weight_decay * weights
        # Clip the gradient: a large step would saturate the sigmoid at all-positive predictions, where gradients vanish.
        velocity = 0.9 * velocity - gradient * max_grad_norm / max(
            np.linalg.norm(gradient), max_grad_norm
        )
        weights = weights + velocity
    return QualityModel(weights[:-1], float(weights[-1] - mean @ weights[:-1]), prior)


def estimate_prior(x_pos: np.ndarray, x_unl: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    Top-scoring texts are assumed to be all positive, so the fraction of unlabelled texts in the top bin is the prior
    times the fraction of trusted texts in it. Texts are split into two folds, each scored by a model fit on the other.
    """
    scores = np.zeros(len(x_pos)), np.zeros(len(x_unl))
    # Assign folds by content, so that a text present in both samples lands in the same fold.
    folds = [x.view(np.uint32).sum(axis=1) % 2 for x in (x_pos, x_unl)]
    for fold in (0, 1):
        train_sets = x_pos[folds[0] != fold], x_unl[folds[1] != fold]
        if all(map(len, train_sets)):
            model = minimise_risk(*train_sets, INITIAL_PRIOR)
            for x, sample_folds, sample_scores in zip((x_pos, x_unl), folds, scores):
                sample_scores[sample_folds == fold] = model.probabilities(
                    x[sample_folds == fold]
                )
    pos_tail, unl_tail = (
        1 - np.searchsorted(np.sort(s), scores[0]) / len(s) for s in scores
    )
    # A 90% confidence bound on the error of both tail fractions, which penalises narrow bins.
    margin = math.sqrt(math.log(4 / 0.1) / 2) * (
        len(x_pos) ** -0.5 + len(x_unl) ** -0.5
    )
    best_bin = np.argmin((unl_tail + margin) / pos_tail)
    return float(np.clip(unl_tail[best_bin] / pos_tail[best_bin], 0.01, 0.99))


def _sample_features(docs: DataFrame, max_rows: int) -> np.ndarray:
    def extract_features(texts: pa.Array) -> Columns:
        return {
            "features": to_list_array(
                text_features(texts).ravel(), np.arange(len(texts) + 1) * N_FEATURES
            )
        }

    texts = docs.select(coalesce("text", lit("")).alias("text"))
    (n_distinct,) = texts.agg(approx_count_distinct("text")).first()
    sample = texts.filter(
        in_sample(col("text"), max_rows / max(n_distinct, 1))
    ).distinct()
    features = add_columns(
        sample, extract_features, "features array<float>", col("text")
    )
    table = (
        features.select(xxhash64("text").alias("draw"), "features")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    return (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

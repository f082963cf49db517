"""A log-bilinear language model over token ids, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by its position matrix. A token's score is
the dot product of that vector with the token's output embedding, plus its unigram log-probability. The softmax is
class-factored: it predicts a token class first, then a token within that class (Baltescu and Blunsom, 2015). Exact
normalisation therefore takes two matrix products, each over about sqrt(vocabulary size) outputs.
"""

import math

import numpy as np

from oleometer.llm.arrays import lengths_to_offsets, concat_ranges

NOISE_SAMPLES = 10
# Number of targets in a class that share noise samples, which lets noise scores be computed as a matrix product.
CHOICES_PER_DRAW = 16
# Sized so that the scores for one batch of tokens fit in the CPU cache.
_TOKENS_PER_MATMUL = 2048


class LogBilinear:
    """A log-bilinear model, initialised to predict the given unigram probabilities.

    Outputs are arranged in groups of `width`: one group for each class's tokens, and a final one for the classes.
    """

    def __init__(self, unigrams: np.ndarray, history: int, dimensions: int, seed: int):
        self.history = history
        self._dimensions = dimensions
        self._n_tokens = len(unigrams)
        self._width = math.isqrt(len(unigrams) - 1) + 1
        probs_by_class = np.pad(
            unigrams, (0, self._width**2 - len(unigrams))
        ).reshape(self._width, self._width)
        groups = np.vstack((probs_by_class, probs_by_class.sum(axis=1)))
        self._noise = groups / np.maximum(
            groups.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        # Offset the CDF of group g to span [g, g + 1], so that one binary search samples noise for all groups.
        self._noise_ladder = (
            np.minimum(self._noise.cumsum(axis=1), 1) + np.arange(len(groups))[:, None]
        ).ravel()

        # A predicted vector's last coordinate is always 1, so an output embedding's last coordinate acts as a bias.
        self.weights = np.zeros(
            (len(unigrams) + history * dimensions + groups.size) * dimensions,
            np.float32,
        )
        input_embeddings, position_weights, _ = self._unpack(self.weights)
        input_embeddings[:] = np.random.default_rng(seed).normal(
            0, 0.1, input_embeddings.shape
        )
        position_weights[:] = np.tile(np.eye(dimensions), (history, 1))

    def _unpack(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, the stacked position matrices and the output embeddings."""
        split_points = [
            self._n_tokens,
            self._n_tokens + self.history * self._dimensions,
        ]
        return np.split(flat.reshape(-1, self._dimensions), split_points)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token embeddings and the predicted vector for each context."""
        input_embeddings, position_weights, _ = self._unpack(self.weights)
        embedded = input_embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = embedded @ position_weights
        predicted[:, -1] = 1
        return embedded, predicted

    def _choices(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target output indices (tokens, then classes), their sort order by group, and the group sizes."""
        targets = np.concatenate((tokens, self._width**2 + tokens // self._width))
        groups = (targets // self._width).astype(np.uint16)
        return targets, np.argsort(groups, kind="stable"), np.bincount(groups)

    def log_probs(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each token given its context."""
        output_embeddings = self._unpack(self.weights)[2].reshape(
            *self._noise.shape, -1
        )
        batches = np.array_split(contexts, math.ceil(len(tokens) / _TOKENS_PER_MATMUL))
        predicted = np.concatenate([self._predict(batch)[1] for batch in batches])
        targets, order, group_sizes = self._choices(tokens)
        result = np.empty(len(targets))
        for group, members in enumerate(np.split(order, np.cumsum(group_sizes)[:-1])):
            unigrams = np.trim_zeros(self._noise[group], "b")
            group_embeddings = output_embeddings[group, : len(unigrams)].copy()
            group_embeddings[:, -1] += np.log(unigrams)
            for start in range(0, len(members), _TOKENS_PER_MATMUL):
                batch = members[start : start + _TOKENS_PER_MATMUL]
                scores = group_embeddings @ predicted.take(batch, axis=0, mode="wrap").T
                scores -= scores.max(axis=0)
                target_scores = scores[
                    targets[batch] % self._width, np.arange(len(batch))
                ]
                result[batch] = target_scores - np.log(
                    np.exp(scores, out=scores).sum(axis=0)
                )
        return result.reshape(2, -1).sum(axis=0)

    def gradient(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the NCE loss gradient, contrasting each class and token with `NOISE_SAMPLES` unigram samples."""
        _, position_weights, output_embeddings = self._unpack(self.weights)
        embedded, predicted = self._predict(contexts)
        targets, order, group_sizes = self._choices(tokens)
        predicted = np.tile(predicted, (2, 1))
        target_embeddings = output_embeddings.take(targets, axis=0)
        target_errors = (
            _nce_posterior(np.einsum("ij,ij->i", predicted, target_embeddings))[:, None]
            - 1
        )

        # Batch the targets that share a noise draw. Unused slots are zero-padded and add nothing to the gradient.
        draw_counts = -(-group_sizes // CHOICES_PER_DRAW)
        slots = np.empty_like(order)
        slots[order] = concat_ranges(
            lengths_to_offsets(draw_counts)[:-1] * CHOICES_PER_DRAW, group_sizes
        )
        predicted_by_draw = np.zeros(
            (draw_counts.sum(), CHOICES_PER_DRAW, self._dimensions), np.float32
        )
        predicted_by_draw.reshape(-1, self._dimensions)[slots] = predicted
        groups = np.repeat(np.arange(len(draw_counts)), draw_counts)[:, None]
        noise_ids = np.searchsorted(
            self._noise_ladder[:-1],
            groups + rng.random((len(groups), NOISE_SAMPLES)),
            "right",
        )
        noise_embeddings = output_embeddings.take(noise_ids, axis=0)
        noise_errors = _nce_posterior(predicted_by_draw @ noise_embeddings.mT)

        noise_term = (
            (noise_errors @ noise_embeddings)
            .reshape(-1, self._dimensions)
            .take(slots, axis=0)
        )
        predicted_grad = np.add(
            *np.split(target_errors * target_embeddings + noise_term, 2)
        )
        predicted_grad[:, -1] = 0
        gradient = np.zeros_like(self.weights)
        input_grad, position_grad, output_grad = self._unpack(gradient)
        _scatter_add(input_grad, contexts, predicted_grad @ position_weights.T)
        position_grad[:] = embedded.T @ predicted_grad
        _scatter_add(output_grad, targets, target_errors * predicted)
        _scatter_add(output_grad, noise_ids, noise_errors.mT @ predicted_by_draw)
        return gradient


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a sample is data rather than noise, given its score relative to the unigram's."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(NOISE_SAMPLES)))


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add vectors to rows in place, accumulating repeated indices. `np.add.at` is only fast on 1-D arrays."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, axis=0)
    # The fast path also requires NumPy's canonical dtype object, which unpickled arrays do not have.
    np.add.at(
        table.reshape(-1).view(np.float32),
        flat_indices.ravel(),
        values.ravel().view(np.float32),
    )

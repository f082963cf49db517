"""Train a log-bilinear language model on a corpus and score texts with it and with a unigram baseline.

Texts are split on ASCII whitespace, lower-cased (A-Z only) and terminated with an end-of-sequence (EOS) token. The
network predicts the most frequent tokens plus a single rare token representing all others. The rare token's
probability mass is distributed using exact corpus counts, so the model is normalised over the full training
vocabulary plus one unknown word.

The word count table grows with the corpus, so it stays distributed. A bounded head vocabulary is shipped to each
task, and counts for rarer words are looked up with a join. The network is trained on all texts using parameter
mixing (McDonald et al., 2010): each shard trains a replica, and the replicas are averaged after every phase.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from oleometer.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
)
from oleometer.llm.batches import Columns, add_columns, map_slices, slice_batches
from oleometer.llm.log_bilinear import LogBilinear
from oleometer.runtime import materialize, ship_package_to_executors, observe_metrics

# Additive smoothing constant, applied to every token and to the unknown word.
PSEUDO_COUNT = 0.1
# Reserved token ids. END (EOS) also left-pads the context at the start of a text.
END, RARE = 0, 1
# Once this limit is reached, shard size grows instead of shard count.
MAX_SHARDS = 100_000
# Maximum number of replicas a task averages per weight chunk. Larger numbers use multi-level tree aggregation.
COPIES_PER_AVERAGE = 512
_WEIGHTS_PER_CHUNK = 4096
_WEIGHT_CHUNK_SCHEMA = "copy int, start bigint, tokens bigint, weights array<float>"
# Limits the frequent words considered for the head vocabulary to this multiple of its size.
_HEAD_CANDIDATES = 32
# Longer words are excluded from the head vocabulary to bound its size in bytes. They are joined like any rare word.
_HEAD_WORD_BYTES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Up to `network_words` words with at least `least_count` occurrences get embeddings. `head_words` only controls
    which counts are shipped to tasks. Each epoch is split into `phases` phases and uses every text once. Each task
    processes about `shard_tokens` tokens.
    """

    network_words: int = 4094
    least_count: int = 5
    history: int = 3
    dimensions: int = 16
    epochs: int = 1
    phases: int = 4
    shard_tokens: int = 1 << 20
    step_tokens: int = 4096
    learning_rate: float = 0.2
    head_words: int = 1 << 17
    seed: int = 0


@dataclass(frozen=True)
class HeadVocabulary:
    """The top `words` in descending frequency order, plus corpus totals. The first `n_embedded` have embeddings."""

    words: pa.Array
    counts: np.ndarray
    n_embedded: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def total(self) -> float:
        """The sum of all smoothed counts."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def unigrams(self) -> np.ndarray:
        """Return unigram probabilities by token id. With no training data, END and RARE are equally likely."""
        end = self.n_texts + PSEUDO_COUNT
        embedded = self.counts[: self.n_embedded] + PSEUDO_COUNT
        weights = np.concatenate(
            ([end, max(self.total - end - embedded.sum(), PSEUDO_COUNT)], embedded)
        )
        return weights / weights.sum()

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's index in the head vocabulary, or the vocabulary size if the word is absent."""
        return (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()[words.codes]
        )

    def examples(
        self, ranks: np.ndarray, offsets: np.ndarray, history: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context ids (one row per token) and target ids for all tokens, including EOS."""
        tokens = np.insert(
            np.where(ranks < self.n_embedded, ranks + RARE + 1, RARE), offsets[1:], END
        )
        positions = concat_ranges(0, np.diff(offsets) + 1)
        context_columns = [
            np.where(positions > lag, np.roll(tokens, lag + 1), END)
            for lag in range(history)
        ]
        return np.column_stack(context_columns), tokens


@dataclass(frozen=True)
class LanguageModel:
    """The materialized (`word`, `count`) table of all training words, the head vocabulary and the trained network."""

    counts: DataFrame
    head: HeadVocabulary
    network: LogBilinear


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Count words and train the network on `text`. Nulls are treated as empty, and rows are not deduplicated.

    `doc_id` is only used to spread duplicate texts across shards. The model is independent of input partitioning.
    """
    partial_df = map_slices(
        docs.select("text"), _count_tokens, "word string, count bigint"
    )
    metrics = {
        "texts": "sum(if(word = '', count, 0))",
        "tokens": "sum(count)",
        "distinct": "count(*)",
    }
    counts_df, observation = observe_metrics(
        partial_df.groupBy("word").agg(F.sum("count").alias("count")), metrics
    )
    counts_df = materialize(counts_df, "word_counts").filter("word != ''")
    n_texts, n_tokens, n_distinct = (observation.get[name] or 0 for name in metrics)

    is_frequent = col("count") >= n_tokens / (_HEAD_CANDIDATES * config.head_words)
    frequent_df = counts_df.filter(
        is_frequent & (octet_length("word") <= _HEAD_WORD_BYTES)
    )
    top = (
        frequent_df.orderBy(desc("count"), "word")
        .limit(max(config.head_words, config.network_words))
        .toArrow()
    )
    top_counts = top["count"].to_numpy()
    n_embedded = min(
        config.network_words, int((top_counts >= config.least_count).sum())
    )
    head = HeadVocabulary(
        top["word"].combine_chunks(),
        top_counts,
        n_embedded,
        n_texts,
        n_tokens,
        n_distinct,
    )

    network = LogBilinear(
        head.unigrams(), config.history, config.dimensions, config.seed
    )
    embedded_vocab = replace(
        head,
        words=head.words.take(np.arange(n_embedded)),
        counts=top_counts[:n_embedded],
    )
    for phase in range(config.epochs * config.phases if n_texts else 0):
        network.weights = _train_and_average_weights(
            docs, embedded_vocab, network, config, phase
        )
    return LanguageModel(counts_df, head, network)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full `text` of each input row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` is the number of tokens seen in training. `score` and `base_score` are log10 probabilities under the
    model and the smoothed unigram baseline, respectively. A null text is treated as empty and has only the EOS token.
    Null and duplicate ids are preserved, and other columns are ignored. A model trained on no data gives scores of 0.
    """
    head, network = model.head, model.network

    def score_batch(texts: pa.Array) -> Columns:
        return _score_head(texts, head, network)

    schema = "n_tokens bigint, n_known bigint, base_score double, gain double, rare_words array<string>"
    partial_df = add_columns(
        docs.select("doc_id", "text"), score_batch, schema, col("text")
    ).drop("text")
    # The generated row ids are non-deterministic, so materialize them before using them as a join key.
    partial_df = materialize(
        partial_df.withColumn("row_no", monotonically_increasing_id()), "partial_scores"
    )

    # Words outside the head vocabulary were scored as unknown. Correct their scores using the full count table.
    matched_df = partial_df.select("row_no", explode("rare_words").alias("word")).join(
        model.counts, "word"
    )
    delta = log10(col("count") / PSEUDO_COUNT + 1)
    corrections_df = matched_df.groupBy("row_no").agg(
        count("*").alias("n_seen"), F.sum(delta).alias("rise")
    )
    return partial_df.join(corrections_df, "row_no", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_seen, 0) AS n_known",
        "base_score + coalesce(rise, 0) AS base_score",
        "least(base_score + coalesce(rise, 0) + gain, 0D) AS score",
    )


def _count_tokens(texts: pa.Array) -> Columns:
    """Count tokens in one batch slice, representing EOS as the empty string."""
    words = Words.split(texts)
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    eos_token = pa.array([""], words.distinct.type)
    return {
        "word": pa.concat_arrays([words.distinct, eos_token]),
        "count": np.append(counts, len(texts)),
    }


def _score_head(texts: pa.Array, head: HeadVocabulary, network: LogBilinear) -> Columns:
    """Score texts using only the head vocabulary, and compute the network's log10 `gain` over the unigram baseline."""
    words = Words.split(texts)
    ranks = head.ranks(words)
    n_words = np.diff(words.offsets)
    is_rare = ranks == len(head.words)
    rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
    word_scores = np.log10((np.append(head.counts, 0) + PSEUDO_COUNT) / head.total)
    eos_score = math.log10((head.n_texts + PSEUDO_COUNT) / head.total)

    contexts, tokens = head.examples(ranks, words.offsets, network.history)
    gains = (
        network.log_probs(contexts, tokens) / math.log(10)
        - np.log10(head.unigrams())[tokens]
    )
    return {
        "n_tokens": n_words + 1,
        "n_known": n_words - np.diff(rare_offsets) + (head.n_texts > 0),
        "base_score": np.bincount(
            offsets_to_row_indices(words.offsets), word_scores[ranks], len(texts)
        )
        + eos_score,
        "gain": np.add.reduceat(gains, lengths_to_offsets(n_words + 1)[:-1])
        * (head.n_texts > 0),
        "rare_words": to_list_array(
            words.distinct.take(words.codes[is_rare]), rare_offsets
        ),
    }


def _train_and_average_weights(
    docs: DataFrame,
    head: HeadVocabulary,
    network: LogBilinear,
    config: TrainingConfig,
    phase: int,
) -> np.ndarray:
    """Train one replica per shard of this phase's texts and return their average, weighted by token count."""
    epoch, phase_in_epoch = divmod(phase, config.phases)
    learning_rate = config.learning_rate / math.sqrt(1 + phase)
    n_shards = min(
        math.ceil(head.n_tokens / config.phases / config.shard_tokens), MAX_SHARDS
    )
    hashed_df = docs.select(
        "text", xxhash64("doc_id", "text", lit(epoch), lit(config.seed)).alias("draw")
    )
    phase_df = hashed_df.filter(f"pmod(draw, {config.phases}) = {phase_in_epoch}")
    sharded_df = phase_df.withColumn(
        "shard", expr(f"int(pmod(draw div {config.phases}, {n_shards}))")
    )
    # Training is compute-heavy relative to input size, so give each shard its own partition.
    shuffled_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "draw"
    )

    def train_replica(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([config.seed, phase, key[0].as_py()])
        weights, n_tokens = _run_adagrad_epoch(
            batches, head, network, config, learning_rate, rng
        )
        offsets = np.append(
            np.arange(0, len(weights), _WEIGHTS_PER_CHUNK), len(weights)
        )
        shard = pa.repeat(key[0], len(offsets) - 1)
        counts = np.full(len(offsets) - 1, n_tokens)
        yield pa.record_batch(
            {
                "copy": shard,
                "start": offsets[:-1],
                "tokens": counts,
                "weights": to_list_array(weights, offsets),
            }
        )

    ship_package_to_executors()
    replicas_df = shuffled_df.groupBy("shard").applyInArrow(
        train_replica, _WEIGHT_CHUNK_SCHEMA
    )
    n_replicas = n_shards
    while n_replicas > 1:
        n_replicas = math.ceil(n_replicas / COPIES_PER_AVERAGE)
        rekeyed_df = replicas_df.withColumn("copy", col("copy") % n_replicas)
        replicas_df = rekeyed_df.groupBy("copy", "start").applyInArrow(
            _average_weights, _WEIGHT_CHUNK_SCHEMA
        )
    chunks = replicas_df.toArrow()
    return (
        chunks.sort_by("start")["weights"].combine_chunks().flatten().to_numpy()
        if len(chunks)
        else network.weights
    )


def _run_adagrad_epoch(
    batches: Iterator[pa.RecordBatch],
    head: HeadVocabulary,
    start: LogBilinear,
    config: TrainingConfig,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, int]:
    """Run one AdaGrad pass over `batches` and return the updated weights and the number of tokens processed."""
    network = copy.copy(start)
    network.weights, squared_grad_sum, n_tokens = (
        start.weights.copy(),
        np.ones_like(start.weights),
        0,
    )
    for batch in slice_batches(batches):
        words = Words.split(batch["text"])
        contexts, tokens = head.examples(
            head.ranks(words), words.offsets, network.history
        )
        for minibatch in np.array_split(
            rng.permutation(len(tokens)), math.ceil(len(tokens) / config.step_tokens)
        ):
            gradient = network.gradient(
                contexts.take(minibatch, axis=0), tokens.take(minibatch), rng
            )
            squared_grad_sum += gradient * gradient
            network.weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        n_tokens += len(tokens)
    return network.weights, n_tokens


def _average_weights(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for batch in slice_batches(batches):
        counts = batch["tokens"].to_numpy()
        weighted_sum += counts @ batch["weights"].flatten().to_numpy().reshape(
            len(batch), -1
        )
        n_tokens += counts.sum()
    key_cols = {
        name: pa.repeat(value, 1) for name, value in zip(("copy", "start"), key)
    }
    yield pa.record_batch(
        {
            **key_cols,
            "tokens": [n_tokens],
            "weights": [(weighted_sum / n_tokens).astype(np.float32)],
        }
    )

"""Text shingling and MinHash keys for tensored LSH banding.

Standard banding computes `2 * width` minhashes per hash table. Tensoring (Andoni and Indyk, 2006;
Christiani, 2019) builds two collections of `size` half keys and uses every pair of a left and a right half as a
table key. This gives `size ** 2` tables for the hashing cost of `size`.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oleometer.llm.arrays import (
    Words,
    hash_strings,
    mix64,
    random_odd_integers,
    lengths_to_offsets,
    to_list_array,
)
from oleometer.llm.batches import Columns, add_columns

# Number of shingles permuted at a time, sized so that the permuted values fit in the CPU cache.
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class Banding:
    """Banding parameters: two collections of `size` half keys, each the hash of `width` minhashes."""

    size: int
    width: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float, width: int) -> "Banding":
        """Return the smallest banding whose false negative rate at `threshold` is at most `miss_rate`."""
        if threshold == 1:
            return cls(1, width)
        return cls(
            math.ceil(
                math.log(1 - math.sqrt(1 - miss_rate)) / math.log(1 - threshold**width)
            ),
            width,
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets share a table key, i.e. match on both a left and a right half."""
        return (1 - (1 - similarity**self.width) ** self.size) ** 2


def with_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add `shingles`, the full shingle set of each `text` as sorted 64-bit hashes."""

    def shingle_batch(texts: pa.Array) -> Columns:
        sets = list(_shingle_sets(texts, shingle_words))
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(s) for s in sets]),
            )
        }

    return add_columns(docs, shingle_batch, "shingles array<bigint>", col("text"))


def with_sketch(docs: DataFrame, shingle_words: int, banding: Banding) -> DataFrame:
    """Add each text's shingle set size `n_shingles`, 128-bit set `fingerprint` and key `halves` (left, then right)."""
    n_halves = 2 * banding.size
    multipliers = random_odd_integers(n_halves * banding.width, seed=1).astype(
        np.uint32
    )
    weights = random_odd_integers(n_halves * banding.width, seed=2).reshape(
        n_halves, banding.width
    )

    def sketch_batch(texts: pa.Array) -> Columns:
        signatures = np.full(
            (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        sizes, fingerprints = [], []
        for signature, shingles in zip(signatures, _shingle_sets(texts, shingle_words)):
            sizes.append(len(shingles))
            fingerprints.append(hashlib.sha256(shingles).digest()[:16])
            # Multiplying by an odd number permutes the odd 32-bit integers.
            values = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = values[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        half_keys = mix64(
            (signatures.reshape(-1, *weights.shape) * weights).sum(axis=2)
        ).view(np.int64)
        half_keys = to_list_array(
            half_keys.ravel(), np.arange(len(texts) + 1) * n_halves
        )
        return {"n_shingles": sizes, "fingerprint": fingerprints, "halves": half_keys}

    return add_columns(
        docs,
        sketch_batch,
        "n_shingles bigint, fingerprint binary, halves array<bigint>",
        col("text"),
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = Words.split(texts)
    hashes = hash_strings(words.distinct)[words.codes]
    weights = random_odd_integers(shingle_words, seed=0)
    for start, end in pairwise(words.offsets.tolist()):
        if start == end:
            yield hashes[:0]
        else:
            shingles = np.sort(
                mix64(np.correlate(hashes[start:end], weights[: end - start]))
            )
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

"""SentencePiece encoding with subword regularisation, and lossless decoding.

Segmentations are sampled in proportion to their probability by forward filtering and backward sampling over the
piece lattice (Kudo, 2018). Texts are not normalised, and a literal "▁" uses byte fallback, so nothing is lost.
Encoding and decoding are both map-only and need no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from oleometer.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
    to_list_array,
)
from oleometer.llm.batches import Columns, add_columns
from oleometer.llm.lattice import Lattice, Vocabulary

_SPACE = ord(" ")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    sharpness: float = 0.5,
    seed: int = 0
) -> DataFrame:
    """Tokenise each `text`, adding `piece_ids`, their count `n_pieces`, and `lossless` (whether they round-trip).

    Each segmentation is weighted by its probability raised to the power `sharpness`: 0 samples uniformly, and 1
    follows the model. Sampling depends only on the text, the `key` column and `seed`, so task retries and duplicate
    rows give the same result; use a new seed for each training epoch. A null key is treated like any other key.

    A null text gives null ids and an empty text gives an empty array; both have 0 pieces and are lossless. Invalid
    UTF-8 bytes are read as U+FFFD. Other columns pass through, unless they share a name with an output column.
    """
    if not 0 <= sharpness <= 1:
        raise ValueError("sharpness must lie between 0 and 1")
    log_weights = sharpness * vocabulary.log_probs

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> Columns:
        ids = _sample_ids(
            vocabulary, log_weights, texts, seeds.to_numpy().view(np.uint64)
        )
        is_lossless = pc.equal(
            _decode_ids(vocabulary, ids), texts.cast(pa.large_binary())
        )
        return {
            "piece_ids": ids,
            "n_pieces": ids.value_lengths().fill_null(0),
            "lossless": is_lossless.fill_null(True),
        }

    inputs = make_valid_utf8("text"), xxhash64(key, lit(seed))
    return add_columns(
        docs,
        encode_batch,
        "piece_ids array<int>, n_pieces bigint, lossless boolean",
        *inputs
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `piece_ids` into the `text` column.

    A null array gives a null text. Control ids, unknown ids and null elements are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return {"text": _decode_ids(vocabulary, ids)}

    decoded = add_columns(encoded, decode_batch, "text binary", col("piece_ids"))
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _sample_ids(
    vocabulary: Vocabulary, log_weights: np.ndarray, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    data, offsets = to_bytes(texts)
    # SentencePiece prepends a space to each text, so that the first word is tokenised like any other.
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + lengths_to_offsets(non_empty)

    # Pieces never cross word boundaries, so forward filtering runs only once per distinct word.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_bytes(data, boundaries).dictionary_encode()
    word_seeds = np.repeat(
        seeds - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA,
        np.diff(np.searchsorted(boundaries, offsets)),
    )
    ids_by_end = Lattice(vocabulary, words.dictionary).sample(
        log_weights, words.indices.to_numpy(), boundaries, word_seeds
    )

    oov_ends = np.flatnonzero(ids_by_end >= vocabulary.size)
    oov_lengths = vocabulary.n_bytes[ids_by_end[oov_ends]]
    fallback_positions = concat_ranges(oov_ends + 1 - oov_lengths, oov_lengths)
    ids_by_end[fallback_positions] = vocabulary.byte_ids[data[fallback_positions]]
    piece_ends = np.flatnonzero(ids_by_end >= 0)
    return to_list_array(
        ids_by_end[piece_ends], np.searchsorted(piece_ends, offsets), texts.is_null()
    )


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    flat = ids.flatten().fill_null(-1).to_numpy()
    data, offsets = to_bytes(
        vocabulary.surfaces.take(
            pa.array(flat, mask=(flat < 0) | (flat >= vocabulary.size))
        )
    )
    texts = from_bytes(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
    return pc.if_else(ids.is_valid(), texts, None)

"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), and decoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from lotledger.llm.corpus import text_or_empty
from lotledger.llm.lattice import Lattice, Vocabulary, shared_vocabulary
from lotledger.llm.ragged import RaggedArray, iter_batch_slices, splitmix64
from lotledger.llm.workers import BATCH_BYTES, Columns, map_batches

_ENCODED_SCHEMA = (
    "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean"
)


def sample_pieces(
    docs: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample one segmentation per text: ``doc_id``, ``piece_ids``, ``n_pieces``, ``lossless``.

    Samples from all segmentations, weighted by probability raised to the power ``alpha``: 0 is
    uniform, and a large value almost always picks the most likely one. Sampling depends only on the
    text, its ``doc_id`` and ``seed``, so retries are deterministic. Use a new seed for each epoch.
    ``lossless`` indicates whether the ids decode back to the original text.

    A null or empty text has no pieces. Rows are encoded independently, even with a null id, and
    duplicate rows get the same piece ids.
    """
    model_bytes = Path(model_path).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary = shared_vocabulary(model_bytes)
        weights = alpha * log_probabilities(vocabulary)
        seeds = batch["seed"].to_numpy().view(np.uint64)
        ids = _sample_segmentations(
            vocabulary, weights, _add_leading_space(batch["text"]), seeds
        )
        return {
            "doc_id": batch["doc_id"],
            "piece_ids": ids.to_lists(),
            "n_pieces": ids.lengths,
            "lossless": pc.equal(
                _decode(vocabulary, ids), batch["text"].cast(pa.binary())
            ),
        }

    doc_id = col("doc_id").cast("bigint")
    rows = docs.select(
        doc_id, text_or_empty(), xxhash64(doc_id, lit(seed)).alias("seed")
    )
    return map_batches(rows, encode_batch, _ENCODED_SCHEMA, sized_by="text")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Control pieces, null ids and null arrays decode to empty text. Out-of-vocabulary ids raise an
    error, and invalid UTF-8 bytes become replacement characters.
    """
    model_bytes = Path(model_path).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary = shared_vocabulary(model_bytes)
        id_lists = batch["piece_ids"]
        chunks = iter_batch_slices(
            id_lists.value_lengths().to_numpy(), BATCH_BYTES // 4
        )
        texts = [
            _decode(vocabulary, RaggedArray.of_lists(id_lists[chunk]))
            for chunk in chunks
        ]
        return {"doc_id": batch["doc_id"], "text": pa.concat_arrays(texts)}

    ids = array_compact(coalesce("piece_ids", array())).cast("array<int>")
    rows = encoded.select(col("doc_id").cast("bigint"), ids.alias("piece_ids"))
    decoded = map_batches(rows, decode_batch, "doc_id bigint, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Return the log-probability of each piece.

    Unigram scores are already log-probabilities. BPE scores are only integer merge ranks, so their
    probabilities are derived from each piece's position in the model file using Zipf's law.
    """
    if (vocabulary.scores % 1).any():
        return vocabulary.scores
    frequencies = 1 / np.arange(1, vocabulary.size + 1)
    return np.log(frequencies / frequencies.sum())


def _sample_segmentations(
    vocabulary: Vocabulary, weights: np.ndarray, texts: RaggedArray, seeds: np.ndarray
) -> RaggedArray:
    """Run forward filtering once per distinct word, then backward sampling for each occurrence."""
    words, occurrences = vocabulary.words(texts)
    lattice = Lattice(vocabulary, words)
    edge_cdf = _cumulative_probabilities(lattice, weights)

    # Random draws hash the row's seed and text offset, so they don't depend on the rest of the batch.
    keys = (seeds - texts.starts.view(np.uint64))[occurrences.owners]
    positions = np.cumsum(words.lengths[occurrences.values])
    nodes = lattice.last_nodes[occurrences.values]
    piece_by_position = np.full(len(texts.values), -1, np.int32)
    while len(nodes):
        draws = (splitmix64(keys + positions.view(np.uint64)) >> np.uint64(11)).view(
            np.int64
        ) * 2.0**-53
        edges = lattice.first_edges[nodes]
        to_advance = np.flatnonzero(draws >= edge_cdf[edges])
        while len(to_advance):
            edges[to_advance] += 1
            to_advance = to_advance[draws[to_advance] >= edge_cdf[edges[to_advance]]]
        positions = positions - lattice.spans[edges]
        nodes = lattice.tails[edges]
        piece_by_position[positions] = lattice.pieces[edges]
        active = np.flatnonzero(nodes >= len(words))
        keys = keys[active]
        positions = positions[active]
        nodes = nodes[active]
    starts = np.flatnonzero(piece_by_position >= 0)
    return RaggedArray(
        piece_by_position[starts], np.searchsorted(starts, texts.offsets)
    )


def _cumulative_probabilities(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Compute the CDF over each node's incoming edges, with the last value set to exactly 1."""
    probabilities = lattice.last_piece_chances(weights)
    edges = lattice.first_edges[:-1]
    last_edges = lattice.first_edges[1:] - 1
    cdf_ends = last_edges[last_edges >= edges]
    while len(active := np.flatnonzero(edges + 1 < last_edges)):
        edges = edges[active] + 1
        last_edges = last_edges[active]
        probabilities[edges] += probabilities[edges - 1]
    probabilities[cdf_ends] = 1
    return probabilities


def _add_leading_space(texts: pa.Array) -> RaggedArray:
    """Prepend SentencePiece's dummy prefix (a space) to each non-empty text."""
    prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
    return RaggedArray.of_bytes(pc.if_else(pc.equal(texts, ""), b"", prefixed))


def _decode(vocabulary: Vocabulary, ids: RaggedArray) -> pa.Array:
    if ((ids.values < 0) | (ids.values >= vocabulary.size)).any():
        raise ValueError(f"piece ids must lie between 0 and {vocabulary.size - 1}")
    texts = vocabulary.spellings.spell(ids).to_binaries()
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )

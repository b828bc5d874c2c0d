"""Word shingle sets and their MinHash signatures.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words
than the shingle width yields one shingle of all its words, and a text without words yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lotledger.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

SIGNATURE_SIZE = 128

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    splitmix64(np.arange(SIGNATURE_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
)

# Chunk size chosen so that the hashes for all permutations fit in the CPU cache.
_SHINGLES_PER_STEP = 1024


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles as tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Compute each text's 64-bit shingle hashes, preserving order and duplicates."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    indices = encoded.indices.to_numpy()
    is_word = (vocabulary != b"")[indices]
    row_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    word_hashes = RaggedArray(hashes[indices[is_word]], row_offsets)

    padded = word_hashes.followed_by(0, times=width - 1)
    num_windows = len(padded.values) - (width - 1)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes = splitmix64(
            window_hashes ^ padded.values[offset : offset + num_windows]
        )
    counts = np.maximum(word_hashes.lengths - (width - 1), word_hashes.lengths > 0)
    return RaggedArray(
        window_hashes[concat_ranges(padded.starts, counts)], lengths_to_offsets(counts)
    )


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique hashes in ascending order."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


def minhash_signature(hashes: np.ndarray) -> np.ndarray:
    """Return the minimum hash per permutation. Collision probability equals Jaccard similarity."""
    signature = np.full(SIGNATURE_SIZE, np.iinfo(np.uint32).max, np.uint32)
    hashes32 = hashes.astype(np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
        permuted = _PERMUTATIONS[:, None] * hashes32[start : start + _SHINGLES_PER_STEP]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature

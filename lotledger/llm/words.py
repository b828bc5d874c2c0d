"""Word splitting and caching, to compute results once per distinct word instead of per occurrence."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.ragged import RaggedArray, iter_batch_slices

# Memory budget per worker process for cached words and their results.
CACHE_BYTES = 48 << 20

_BYTES_PER_SLOT = 12
_BYTES_PER_COMPUTATION = 1 << 15


def split_words(
    texts: RaggedArray, split_mask: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Split and dictionary-encode texts, returning the distinct words and each text's word indices.

    ``split_mask`` has one flag per boundary between adjacent bytes. Splitting is lossless: whitespace
    is either part of a word or a word of its own, so concatenating the words reproduces the text.
    """
    is_boundary = np.empty(len(texts.values) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = RaggedArray(texts.values, boundaries).to_binaries().dictionary_encode()
    word_indices = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )
    return RaggedArray.of_bytes(encoded.dictionary), word_indices


class WordCache:
    """Cache of the result of ``compute`` for each word, limited to about ``max_bytes``.

    The cache is direct-mapped: a word hashes to a slot that points to the last entry stored there.
    When full, it evicts the newer half of its entries, since common words tend to be cached first.
    Eviction never affects results.
    """

    def __init__(
        self,
        compute: Callable[[RaggedArray], RaggedArray],
        dtype: np.dtype,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._slots = np.zeros(max_bytes // _BYTES_PER_SLOT, np.int32)
        self._words = _BinaryBuffer()
        self._results = _BinaryBuffer()
        self._dtype = dtype

    def look_up(self, words: RaggedArray) -> RaggedArray:
        """Return each word's result, computing cache misses. Words must be distinct and non-empty."""
        if (
            self._slots.nbytes + self._words.nbytes + self._results.nbytes
            > self._max_bytes
        ):
            self._forget_from(len(self._words) // 2 + 1)
        keys = words.to_binaries()
        hashes = np.fromiter(map(hash, keys.to_numpy(zero_copy_only=False)), np.int64)
        slots = hashes % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), keys))
        for batch_slice in iter_batch_slices(
            words.lengths[misses], _BYTES_PER_COMPUTATION
        ):
            new_words = words.take(misses[batch_slice])
            self._results.extend(self._compute(new_words).astype(self._dtype))
            entries[misses[batch_slice]] = len(self._words) + np.arange(len(new_words))
            self._words.extend(new_words)
        self._slots[slots[misses]] = entries[misses]
        return RaggedArray.of_bytes(self._results.take(entries), self._dtype)

    def _forget_from(self, start_entry: int) -> None:
        self._slots[self._slots >= start_entry] = 0
        self._words.truncate(start_entry)
        self._results.truncate(start_entry)


class _BinaryBuffer:
    """Growable buffer of byte strings. Entry 0 is empty, so an unused slot never matches a word."""

    def __init__(self):
        self._content = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + self._offsets.itemsize * len(self._offsets)

    def extend(self, rows: RaggedArray) -> None:
        end_offsets = len(self._content) + rows.values.itemsize * rows.offsets[1:]
        self._offsets.frombytes(end_offsets.astype(np.int32).tobytes())
        self._content += rows.values.tobytes()

    def truncate(self, length: int) -> None:
        del self._content[self._offsets[length] :], self._offsets[length + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)

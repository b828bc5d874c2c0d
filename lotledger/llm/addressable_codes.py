"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each number is split into chunks of bits, lowest first. Level 0 holds the first chunk of every
number, level 1 the second chunk of those that have one, and so on. A bitmap tells which numbers go
on, and the count of set bits before a number is its place in the next level. So small numbers take
little room, and any number can be read without decoding its neighbours.

The layout, all little-endian and padded to multiples of eight bytes::

    "DAC1", uint32 levels
    per level: uint32 width, uint32 count
    per level: count chunks of width bits, and eight spare bytes
               unless it is the last: count continuation bits, and the rank directory,
               a uint32 for every 512 of these bits that counts the set bits before them
"""

import struct
from dataclasses import dataclass

import numpy as np

MAGIC = b"DAC1"

_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK

# Per-value overhead of a non-final level: one continuation bit plus a share of the rank directory.
_CONTINUATION_BITS = 1 + 32 / _BITS_PER_RANK


def encode(numbers: np.ndarray) -> bytes:
    """Encode ``numbers`` using the chunk widths that minimise the encoded size."""
    remaining = np.ascontiguousarray(numbers, "<u4")
    widths = find_optimal_widths(remaining)
    header = [MAGIC + struct.pack("<I", len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(remaining)))
        bits = np.unpackbits(
            remaining.view(np.uint8).reshape(-1, 4), 1, width, bitorder="little"
        )
        body.append(
            _pad_to_multiple(
                np.packbits(bits, bitorder="little").tobytes() + bytes(8), 8
            )
        )
        if level < len(widths):
            remaining = remaining >> np.uint32(width)
            has_next = remaining > 0
            bitmap = _pad_to_multiple(
                np.packbits(has_next, bitorder="little").tobytes(), _BITS_PER_RANK // 8
            )
            words = np.frombuffer(bitmap, "<u8").reshape(-1, _WORDS_PER_RANK)
            popcounts = np.bitwise_count(words).sum(axis=1)
            body += [
                bitmap,
                _pad_to_multiple(
                    (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(), 8
                ),
            ]
            remaining = remaining[has_next]
    return b"".join(header + body)


def find_optimal_widths(numbers: np.ndarray) -> list[int]:
    """Find the optimal chunk width per level by dynamic programming over level boundaries."""
    max_bits = max(int(numbers.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for start in reversed(range(max_bits)):
        num_values = np.count_nonzero(numbers >= 1 << start) if start else len(numbers)
        candidates = []
        for end, (cost, later_widths) in best.items():
            bits_per_value = end - start + _CONTINUATION_BITS * (end < max_bits)
            candidates.append(
                (cost + num_values * bits_per_value, [end - start, *later_widths])
            )
        best[start] = min(candidates)
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    # Overlapping 8-byte windows, one per byte offset, so a single read covers any chunk.
    windows: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        shifted = self.windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        return shifted.astype(np.uint32) & np.uint32((1 << self.width) - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices >> 6] >> (indices & 63).view(np.uint64)
        ) & np.uint64(1) > 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count set bits before each index, using one directory entry and at most eight words."""
        blocks, bit_offsets = np.divmod(indices, _BITS_PER_RANK)
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK)[blocks]
        is_before = np.arange(_WORDS_PER_RANK) < (bit_offsets >> 6)[:, None]
        full_word_counts = (np.bitwise_count(words) * is_before).sum(
            axis=1, dtype=np.int64
        )
        low_mask = (np.uint64(1) << (indices & 63).view(np.uint64)) - np.uint64(1)
        partial_word_counts = np.bitwise_count(self.bitmap[indices >> 6] & low_mask)
        return self.directory[blocks] + full_word_counts + partial_word_counts


class AddressableCode:
    """Zero-copy reader for a directly addressable code stored in bytes or any other buffer."""

    def __init__(self, code: bytes):
        magic, num_levels = struct.unpack_from("<4sI", code)
        if magic != MAGIC:
            raise ValueError("not a directly addressable code")
        level_headers = (
            np.frombuffer(code, "<u4", 2 * num_levels, 8).reshape(-1, 2).tolist()
        )
        offset = 8 + 8 * num_levels
        self._levels = []
        for level, (width, count) in enumerate(level_headers, 1):
            chunk_bytes = 8 * -(-count * width // 64)
            windows = np.ndarray(chunk_bytes + 1, "<u8", code, offset, strides=1)
            offset += chunk_bytes + 8
            num_blocks = -(-count // _BITS_PER_RANK) if level < num_levels else 0
            bitmap = np.frombuffer(code, "<u8", num_blocks * _WORDS_PER_RANK, offset)
            directory = np.frombuffer(code, "<u4", num_blocks, offset + bitmap.nbytes)
            offset += bitmap.nbytes + 8 * -(-num_blocks // 2)
            self._levels.append(_Level(width, count, windows, bitmap, directory))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each lookup takes O(1) reads per level."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"positions must lie below {len(self)}")
        numbers = np.zeros(len(indices), "<u4")
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            numbers[pending] |= level.chunks(indices) << np.uint32(shift)
            if level is not self._levels[-1]:
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.width
        return numbers

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank queries."""
        *earlier_levels, last_level = self._levels
        numbers = last_level.chunks(np.arange(last_level.count))
        for level in reversed(earlier_levels):
            bits = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.count, bitorder="little"
            )
            high_bits = numbers
            numbers = level.chunks(np.arange(level.count))
            numbers[np.flatnonzero(bits.view(bool))] |= high_bits << np.uint32(
                level.width
            )
        return numbers


def _pad_to_multiple(content: bytes, multiple: int) -> bytes:
    return content + bytes(-len(content) % multiple)

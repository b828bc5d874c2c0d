"""Tokenization from a ``tokenizers`` definition, cached so each distinct word is encoded once."""

from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotledger.llm.ragged import RaggedArray, lengths_to_offsets
from lotledger.llm.words import WordCache, split_words
from lotledger.llm.workers import resident

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Leading UTF-8 bytes of all characters that a regex engine might treat as whitespace.
_MAY_START_SPACE = np.zeros(256, bool)
_MAY_START_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = (
    True
)

# Covers every kind of split point, in contexts where a tokenizer might merge across it.
_PROBE_TEXT = "In the end, it's one of the\nbest.\n\n  Isn't it...?\r\n\tSee a.com, 1 234,5 été. Σ \n"


def make_text_encoder(
    tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], RaggedArray]:
    """Return an executor-side function that tokenizes each text and appends ``end_id``.

    The tokenizer definition is captured in the closure, so executors don't need the file.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return (
        lambda texts: _get_shared_tokenizer(definition)
        .encode(texts)
        .followed_by(end_id)
    )


class CachingTokenizer:
    """Cached equivalent of ``Tokenizer.encode`` without special tokens, several times faster.

    Texts are split at boundaries that word-level tokenizers never merge across, and each word is
    looked up in a cache. Falls back to encoding whole texts if the tokenizer does merge across them.
    Special token strings are encoded as plain text, so a document can't inject an end token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        max_token_id = max(self._tokenizer.get_vocab().values())
        self._cache = WordCache(self._encode_words, np.min_scalar_type(max_token_id))
        self.by_word = self._keeps_words_apart()

    def encode(self, texts: pa.Array) -> RaggedArray:
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE_TEXT])
        return all(token.special for token in added_tokens) and np.array_equal(
            self._encode_by_word(probe).values, self._encode_whole(probe).values
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode
        id_lists = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return RaggedArray(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
            lengths_to_offsets(lengths),
        )

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        words, word_indices = split_words(
            text_bytes, _find_safe_split_points(text_bytes.values)
        )
        return self._cache.look_up(words).astype(ID_TYPE).spell(word_indices)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        strings = (
            words.to_binaries()
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return RaggedArray(np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths))


@resident
def _get_shared_tokenizer(definition: str) -> CachingTokenizer:
    """Return the worker process's shared tokenizer, so its cache is reused across tasks."""
    return CachingTokenizer(definition)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries that a word-level tokenizer never merges across.

    It is safe to split between a visible character and a space or line feed, after a single line
    feed between two visible characters, and between an ASCII letter and a full stop or comma.
    """
    is_visible = ~_MAY_START_SPACE[data]
    is_continuation = (data[1:] & np.uint8(0xC0)) == 0x80
    for _ in range(2):
        is_visible[1:] &= is_visible[:-1] | ~is_continuation
    left, right = data[:-1], data[1:]
    split_mask = is_visible[:-1] & ((right == ord(" ")) | (right == ord("\n")))
    split_mask[1:] |= split_mask[:-1] & (left[1:] == ord("\n")) & is_visible[2:]
    after_letter = (left | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    return split_mask | (after_letter & ((right == ord(".")) | (right == ord(","))))

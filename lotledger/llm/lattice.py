"""Word segmentation lattices over a SentencePiece vocabulary.

No piece crosses a word boundary, so summing or sampling over the segmentations of a text is
exactly equivalent to doing so word by word.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from lotledger.llm.ragged import RaggedArray, lengths_to_offsets
from lotledger.llm.words import split_words
from lotledger.llm.workers import resident

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as byte sequences.

    Texts are not normalised, and spaces are matched literally. A space marker in the input is
    therefore treated like any other out-of-vocabulary character, so tokenisation is lossless.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.scores = np.array(
            [processor.get_score(piece) for piece in range(self.size)]
        )
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if not all(processor.is_byte(self.byte_pieces.tolist())):
            raise ValueError(
                "the model has no byte fallback, so it can't spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
            for piece in range(self.size)
            if not any(is_special(piece) for is_special in special_checks)
        }
        bytes_by_piece = normal_pieces | {
            piece: bytes([b]) for b, piece in enumerate(self.byte_pieces)
        }
        piece_bytes = [bytes_by_piece.get(piece, b"") for piece in range(self.size)]
        lengths = np.fromiter(map(len, piece_bytes), np.int64)
        self.spellings = RaggedArray(
            np.frombuffer(b"".join(piece_bytes), np.uint8), lengths_to_offsets(lengths)
        )
        self._index(normal_pieces)

    def words(self, texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Split texts between bytes that are never adjacent in any piece; see ``split_words``."""
        byte_pairs = texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        return split_words(texts, self._never_joined[byte_pairs])

    def matches(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte offset, length and id of every piece in the words, shortest first.

        A character that has no piece of its own falls back to one piece per byte.
        """
        data = words.values
        is_word_end = np.zeros(len(data), bool)
        is_word_end[words.offsets[1:] - 1] = True
        has_char_piece = np.zeros(len(data), bool)
        ends = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int64)
        matches_by_length = []
        while len(ends):
            length = len(matches_by_length) + 1
            states = self._transitions.get_indexer(states << 8 | data[ends]) + 1
            hits = np.flatnonzero(self._piece_of_state[states] >= 0)
            starts = ends[hits] - (length - 1)
            pieces = self._piece_of_state[states[hits]]
            matches_by_length.append(
                (starts, np.full(len(hits), length, np.int32), pieces)
            )
            has_char_piece[
                starts[self._is_character[pieces], None] + np.arange(length)
            ] = True
            active = np.flatnonzero((states > 0) & ~is_word_end[ends])
            ends, states = ends[active] + 1, states[active]
        oov_offsets = np.flatnonzero(~has_char_piece).astype(np.int32)
        fallback = (
            oov_offsets,
            np.ones_like(oov_offsets),
            self.byte_pieces[data[oov_offsets]].astype(np.int32),
        )
        return tuple(map(np.concatenate, zip(fallback, *matches_by_length)))

    def _index(self, pieces: dict[int, bytes]) -> None:
        """Build a trie of the pieces. A state's id is its incoming transition's index plus one."""
        transitions: dict[int, int] = {}
        final_states = []
        self._never_joined = np.ones(1 << 16, bool)
        self._is_character = np.zeros(self.size, bool)
        for piece, piece_bytes in pieces.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
            self._is_character[piece] = len(piece_bytes.decode()) == 1
        byte_pairs = {
            pair for piece_bytes in pieces.values() for pair in pairwise(piece_bytes)
        }
        self._never_joined[[left << 8 | right for left, right in byte_pairs]] = False
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        self._piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_of_state[final_states] = list(pieces)


@resident
def shared_vocabulary(model: bytes) -> Vocabulary:
    """Return the model's vocabulary, cached per process and reused across tasks."""
    return Vocabulary(model)


@dataclass(frozen=True)
class _Layer:
    """The edges that end at the same byte offset within their words."""

    edges: slice
    nodes: np.ndarray
    # Start offset of each node's incoming edges within the layer.
    groups: np.ndarray


class Lattice:
    """A graph with a node per byte boundary of each non-empty word and an edge per matching piece.

    Nodes are ordered by their offset in the word, and edges by their end node, so each step of the
    forward algorithm is vectorised across all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: RaggedArray):
        self._vocabulary_size = vocabulary.size
        lengths = words.lengths
        ranks = np.empty(len(words), np.int32)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(words))
        layer_starts = lengths_to_offsets(
            np.cumsum(np.bincount(lengths)[::-1])[::-1]
        ).astype(np.int32)
        word_ids = words.owners
        depths = np.arange(len(word_ids)) - words.starts[word_ids]
        nodes_before, nodes_after = (
            layer_starts[depths + step] + ranks[word_ids] for step in (0, 1)
        )

        starts, spans, pieces = vocabulary.matches(words)
        heads = nodes_after[starts + spans - 1]
        order = (
            np.sort(heads.astype(np.int64) << 32 | np.arange(len(heads))) & 0xFFFFFFFF
        )
        self.heads = heads[order]
        self.tails = nodes_before[starts[order]]
        self.spans = spans[order]
        self.pieces = pieces[order]
        self.last_nodes = layer_starts[lengths] + ranks
        self.first_edges = lengths_to_offsets(
            np.bincount(heads, minlength=layer_starts[-1])
        )
        self._reached = np.flatnonzero(np.diff(self.first_edges))
        self._layer_bounds = np.unique(
            np.searchsorted(self._reached, layer_starts)
        ).tolist()

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all of its segmentations.

        ``log_weights`` has shape ``(n_pieces,)``, or ``(n_pieces, n_models)`` for several models.
        """
        return self._forward(log_weights)[self.last_nodes]

    def last_piece_chances(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's probability, given that the segmentation passes through its head."""
        log_alpha = self._forward(log_weights)
        return np.exp(
            log_alpha[self.tails] + log_weights[self.pieces] - log_alpha[self.heads]
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        edge_counts = self.last_piece_chances(log_weights)
        node_counts = np.zeros(len(self.first_edges))
        node_counts[self.last_nodes] = word_counts
        for end, start in pairwise(reversed(self._layer_bounds)):
            edges = self._layer(start, end).edges
            edge_counts[edges] *= node_counts[self.heads[edges]]
            np.add.at(node_counts, self.tails[edges], edge_counts[edges])
        return np.bincount(self.pieces, edge_counts, self._vocabulary_size)

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((len(self.first_edges), *log_weights.shape[1:]))
        for start, end in pairwise(self._layer_bounds):
            layer = self._layer(start, end)
            edge_scores = (
                log_alpha[self.tails[layer.edges]]
                + log_weights[self.pieces[layer.edges]]
            )
            log_alpha[layer.nodes] = np.logaddexp.reduceat(edge_scores, layer.groups)
        return log_alpha

    def _layer(self, start: int, end: int) -> _Layer:
        nodes = self._reached[start:end]
        offsets = self.first_edges[nodes]
        return _Layer(
            slice(offsets[0], self.first_edges[nodes[-1] + 1]),
            nodes,
            offsets - offsets[0],
        )

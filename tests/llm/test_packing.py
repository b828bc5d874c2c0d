"""Test that sequence packing places each token once and is as compact as best-fit decreasing."""

import random
from bisect import bisect_left, insort
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm.corpus import vocabulary_path
from lotledger.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lotledger.llm.queries import WORD_TOKENIZER_FILE, packing_manifest
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import rows_of

pytestmark = pytest.mark.concurrent


def make_pieces_df(spark, lengths: list[int | None]):
    columns = {"doc_id": range(len(lengths)), "length": pa.array(lengths, pa.int64())}
    conflicting = dict.fromkeys(
        ["piece", "item", "size", "rank", "Offset"], [0] * len(lengths)
    )
    return spark.createDataFrame(pa.table(columns | conflicting))


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that sequences fill from offset 0 without gaps or overflow, and return their count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows_of(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect_left(gaps, length)
        insort(
            gaps,
            (gaps.pop(best_index) if best_index < len(gaps) else capacity) - length,
        )
    return len(gaps)


def test_splits_only_oversized_texts_and_packs_every_row(
    spark, corpus_dir, plain_encoder
):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 2047), (2, "a " * 2048), (3, "a " * 4095)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*plain_encoder(WORD_TOKENIZER_FILE)(text), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected[doc_id, piece, start, len(chunk), crc32(chunk)] += 1
    packed_df = packing_manifest(spark, corpus_dir(rows))
    assert Counter(rows_of(packed_df.drop("sequence_id", "offset"))) == expected
    lengths = [row[3] for row in expected.elements()]
    assert validate_and_count_sequences(packed_df, 2048) == best_fit_decreasing(
        lengths, 2048
    )


@pytest.mark.parametrize(
    "draw_length",
    [
        lambda rng: rng.randint(1, 200),
        lambda rng: min(int(rng.lognormvariate(3.6, 0.9)) + 1, 200),
        lambda rng: rng.choice([1, 1, 67, 101]),
    ],
    ids=["even", "long_tail", "ties"],
)
def test_sequence_count_is_within_tolerance_of_best_fit_decreasing(spark, draw_length):
    rng = random.Random(1)
    lengths = [draw_length(rng) for _ in range(3000)]
    packed_df = pack_pieces(make_pieces_df(spark, lengths), 200)
    assert rows_of(packed_df.select("doc_id", "length")) == [*enumerate(lengths)]
    assert validate_and_count_sequences(packed_df, 200) <= 1.002 * best_fit_decreasing(
        lengths, 200
    )


def test_sample_corpus_packs_into_minimum_sequence_count(spark, sample_dirs):
    packed_df = packing_manifest(spark, sample_dirs["medium"])
    (num_tokens,) = packed_df.groupBy().sum("length").first()
    assert validate_and_count_sequences(packed_df, 2048) == -(-num_tokens // 2048)


def test_packs_by_best_fit_regardless_of_partitioning(spark):
    pieces = make_pieces_df(spark, [9, 8, 7, 6, 4, 3, 2, 1] * 3)
    packed_df = pack_pieces(pieces, 10)
    assert validate_and_count_sequences(packed_df, 10) == 12
    assert rows_of(pack_pieces(pieces.repartition(5), 10)) == rows_of(packed_df)


def test_sequences_are_assembled_largest_piece_first(documents, plain_encoder):
    texts = ["one two", None, "three four five"]
    encode = plain_encoder(WORD_TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        documents(enumerate(texts)), vocabulary_path(WORD_TOKENIZER_FILE), 8, 0
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces, 8)).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([2, 0, 1], [4, 3, 1])
    expected = [*encode(texts[2]), 0, *encode(texts[0]), 0, 0]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(make_pieces_df(spark, [5, length]), 10)

"""Check lattice likelihoods and sampling against brute-force enumeration of segmentations."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from lotledger.llm.lattice import SPACE_MARKER, Lattice, shared_vocabulary
from lotledger.llm.piece_sampling import decode_pieces, log_probabilities, sample_pieces
from lotledger.llm.queries import sampled_segmentations
from lotledger.llm.ragged import RaggedArray
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_document_texts
from tests.support import rows_of

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def processor(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return shared_vocabulary(Path(piece_model).read_bytes())


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        head = (processor.piece_to_id(text[:end].replace(" ", SPACE_MARKER)),)
        if head == (processor.unk_id(),):
            if end > 1:
                continue
            head = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        yield from (
            head + tail for tail in enumerate_segmentations(processor, text[end:])
        )


def test_log_likelihoods_and_expected_counts_match_brute_force(processor, vocabulary):
    words = [" another", "a", "größer", "x🦬y", "      "]
    weights = np.log(np.random.default_rng(1).random((vocabulary.size, 2)))
    lattice = Lattice(vocabulary, RaggedArray.of_bytes(pa.array(words)))

    log_likelihoods = []
    counts = np.zeros(vocabulary.size)
    for occurrences, word in enumerate(words, 1):
        segmentations = [list(ids) for ids in enumerate_segmentations(processor, word)]
        likelihoods = np.exp([weights[ids].sum(axis=0) for ids in segmentations])
        log_likelihoods.append(np.log(likelihoods.sum(axis=0)))
        for ids, posterior in zip(
            segmentations, likelihoods[:, 0] / likelihoods[:, 0].sum()
        ):
            np.add.at(counts, ids, occurrences * posterior)
    assert np.allclose(lattice.log_likelihoods(weights), log_likelihoods)
    assert np.allclose(lattice.expected_counts(weights[:, 0], np.arange(1, 6)), counts)


def test_sampled_segmentations_follow_expected_distribution(
    documents, piece_model, processor, vocabulary
):
    num_samples, alpha = 20_000, 0.2
    docs = documents((doc_id, "the end") for doc_id in range(num_samples))
    sampled_df = sample_pieces(docs, piece_model, alpha).select("piece_ids")
    counts = Counter(tuple(ids) for (ids,) in rows_of(sampled_df))

    segmentations = list(enumerate_segmentations(processor, " the end"))
    weights = np.exp(
        [
            alpha * log_probabilities(vocabulary)[list(ids)].sum()
            for ids in segmentations
        ]
    )
    expected = num_samples * weights / weights.sum()
    assert len(segmentations) // 2 < len(counts) and counts.keys() <= set(segmentations)
    assert (
        np.abs([counts[ids] for ids in segmentations] - expected)
        < 4 * np.sqrt(expected) + 2
    ).all()


def test_sampling_depends_on_doc_id_and_seed_but_not_partitioning(
    documents, piece_model
):
    rows = [(doc_id, generate_text(doc_id // 2, 80)) for doc_id in range(20)]
    first_epoch = rows_of(sample_pieces(documents(rows), piece_model))
    assert (
        rows_of(sample_pieces(documents(rows[::-1], files=1), piece_model))
        == first_epoch
    )
    next_epoch = rows_of(sample_pieces(documents(rows), piece_model, seed=1))
    assert len({tuple(row[1]) for row in first_epoch + next_epoch}) == 2 * len(rows)


def test_edge_case_texts_round_trip_losslessly(documents, piece_model):
    encoded_df = sample_pieces(documents(EDGE_CASE_ROWS), piece_model)
    expected = Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert Counter(rows_of(decode_pieces(encoded_df, piece_model))) == expected
    assert all(
        lossless and size == len(ids) for _, ids, size, lossless in rows_of(encoded_df)
    )


def test_sentencepiece_decodes_sampled_segmentations(spark, sample_dirs, processor):
    encoded = rows_of(sampled_segmentations(spark, sample_dirs["small"]))
    decoded = [(doc_id, processor.decode(ids)) for doc_id, ids, *_ in encoded]
    assert decoded == sorted(read_document_texts(sample_dirs["small"]))


def test_decoding_skips_null_and_control_ids_and_rejects_invalid_ids(
    spark, piece_model, processor
):
    def decode_rows(*rows: list | None) -> list[tuple]:
        table = pa.table({"doc_id": range(len(rows)), "piece_ids": list(rows)})
        return rows_of(decode_pieces(spark.createDataFrame(table), piece_model))

    word_id, lead_byte_id = processor.piece_to_id([f"{SPACE_MARKER}the", "<0xC3>"])
    actual = decode_rows(None, [processor.bos_id(), word_id, None], [lead_byte_id])
    assert actual == [(0, ""), (1, "the"), (2, "\ufffd")]
    with pytest.raises(PythonException, match="piece ids must lie"):
        decode_rows([processor.get_piece_size()])

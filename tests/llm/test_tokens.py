"""Check token ids against the reference tokenizer, and sequential and random store access."""

from functools import cache
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from lotledger.llm.addressable_codes import AddressableCode, find_optimal_widths, encode
from lotledger.llm.corpus import vocabulary_path
from lotledger.llm.queries import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    token_store_manifest,
)
from lotledger.llm.ragged import RaggedArray
from lotledger.llm.token_store import (
    read_token_documents,
    read_tokens_at,
    write_token_store,
)
from lotledger.llm.tokenizer import CachingTokenizer
from lotledger.llm.words import WordCache
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import rows_of

# Fragments that tokenizers handle specially, plus ordinary text to place next to them.
FRAGMENTS = [*" \n\r\t.,'!1aZéΣ中😀\u0301\u00a0\u2003\u3000\x1c\x85"]
FRAGMENTS += ["  ", "'s", "the", "<|endoftext|>"]

numbers = st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))


@cache
def caching_tokenizer(file_name: str) -> CachingTokenizer:
    return CachingTokenizer(
        Path(vocabulary_path(file_name)).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("file_name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_encoder, file_name, texts):
    tokenizer = caching_tokenizer(file_name)
    assert tokenizer.by_word
    actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]
    assert actual == [plain_encoder(file_name)(text) for text in texts]


def test_cross_word_merges_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert CachingTokenizer(tokenizer.to_str()).encode(
        pa.array(["e e"])
    ).values.tolist() == [2, 0]


def test_word_cache_avoids_recomputation_and_stays_correct_on_overflow():
    cache_misses = []

    def duplicate_bytes(words: RaggedArray) -> RaggedArray:
        cache_misses.extend(word.tobytes() for word in words)
        return RaggedArray(words.values.repeat(2), 2 * words.offsets)

    word_cache = WordCache(duplicate_bytes, np.dtype(np.uint8), max_bytes=2000)
    large_batch = [b"%d" % number for number in range(500)]
    for batch in ([b"a"], [], [b"a"], large_batch, large_batch[::-1], large_batch[::3]):
        actual = word_cache.look_up(RaggedArray.of_bytes(pa.array(batch, pa.binary())))
        assert [row[::2].tobytes() for row in actual] == batch
    assert (cache_misses.count(b"a"), cache_misses.count(large_batch[-1])) == (1, 2)


@settings(deadline=None, database=None)
@given(numbers)
def test_addressable_code_round_trips_with_sequential_and_random_access(values):
    code = AddressableCode(encode(np.array(values, np.uint32)))
    assert code.decode().tolist() == values
    assert code.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_skewed_values_compress_into_multiple_levels():
    rng = np.random.default_rng(1)
    values = np.minimum(rng.zipf(1.3, 100_000), 50_000).astype(np.uint32)
    encoded = encode(values)
    indices = rng.integers(len(values), size=5000)
    assert len(find_optimal_widths(values)) > 2
    assert len(encoded) < len(values)
    assert np.array_equal(AddressableCode(encoded).take(indices), values[indices])
    with pytest.raises(IndexError):
        AddressableCode(encoded).take([len(values)])
    with pytest.raises(ValueError, match="not a directly addressable code"):
        AddressableCode(encoded[8:])


def test_token_store_round_trips_documents_and_supports_random_access(
    spark, corpus_dir, out_dir, plain_encoder, many_partitions
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(200)),
    ]
    manifest_df = token_store_manifest(spark, corpus_dir(rows), out_dir=out_dir)

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, len(row[1] or "")))
    doc_tokens = [
        np.array([*plain_encoder(BYTE_TOKENIZER_FILE)(text), 2], "<u4")
        for _, text in rows
    ]
    starts = accumulate(map(len, doc_tokens), initial=0)
    expected = [
        (row[0], start, len(ids), crc32(ids))
        for row, start, ids in zip(rows, starts, doc_tokens)
    ]
    assert manifest_df.orderBy("start").collect() == expected

    stream = [
        (doc_id, token)
        for (doc_id, _), ids in zip(rows, doc_tokens)
        for token in ids.tolist()
    ]
    valid_positions = sorted(
        {*range(0, len(stream), 997), *(row[1] for row in expected), len(stream) - 1}
    )
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, None, -1, len(stream)]})
    )
    tokens_df = read_tokens_at(positions_df, f"{out_dir}/tokens")
    assert rows_of(tokens_df) == [
        (position, *stream[position]) for position in valid_positions
    ]


@pytest.mark.parametrize("text", ["'a copy'", "concat('text ', id)"])
def test_skewed_doc_id_is_written_by_multiple_tasks(
    spark, out_dir, plain_encoder, many_partitions, text
):
    docs = spark.range(0, 800, 1, 16).selectExpr(
        "bigint(NULL) AS doc_id", f"{text} AS text"
    )
    write_token_store(docs, out_dir, vocabulary_path(BYTE_TOKENIZER_FILE), end_id=2)

    stored_rows = read_token_documents(spark, out_dir).orderBy("start").collect()
    expected = sorted(
        [*plain_encoder(BYTE_TOKENIZER_FILE)(row.text), 2] for row in docs.collect()
    )
    assert (
        sorted(np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows)
        == expected
    )
    *starts, total_tokens = accumulate((row.n_tokens for row in stored_rows), initial=0)
    assert [row.start for row in stored_rows] == starts
    parts = spark.read.parquet(f"{out_dir}/parts").collect()
    assert max(part.n_tokens for part in parts) <= total_tokens / 4

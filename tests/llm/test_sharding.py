"""Check that shards are contiguous, balanced by byte size and numbered without gaps."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lotledger.llm.prefix_sums import PrefixSums
from lotledger.llm.queries import shard_manifest
from lotledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import format_rows, plan_of, rows_of


def test_prefix_sums_match_unpartitioned_window(spark, many_partitions):
    df = spark.range(0, 5000, 1, 4).selectExpr(
        "hash(id) % 7 AS key", "id", "id % 9 - 4 AS step"
    )
    prefix_sums = PrefixSums(df, ["key", "id"], ["step"])
    expected = F.sum("step").over(Window.orderBy("key", "id")) - col("step")
    assert rows_of(prefix_sums.add_to(df)) == rows_of(df.select("*", expected))
    assert prefix_sums.total("step") == sum(row_id % 9 - 4 for row_id in range(5000))


def test_rows_are_sharded_by_byte_midpoint_including_edge_cases_and_duplicates(
    spark, corpus_dir
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 7 * n)) for n in range(300)),
        *[(150, "a copy")] * 200,
    ]
    manifest = (
        shard_manifest(spark, corpus_dir(rows)).orderBy("shard", "slot").collect()
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded_docs
    )
    assert Counter(row[:3] for row in manifest) == expected

    ids = [row.doc_id for row in manifest]
    assert ids == [None, None, *sorted(ids[2:])]
    total_bytes = sum(row.size for row in manifest)
    start_byte = 0
    rows_per_shard = Counter()
    for row in manifest:
        shard = (2 * start_byte + row.size) * 24 // (2 * total_bytes)
        assert row[3:] == ("bytes", shard, rows_per_shard[shard], None, start_byte)
        start_byte += row.size
        rows_per_shard[shard] += 1


def test_identical_rows_do_not_cause_partition_skew(spark, many_partitions):
    docs = spark.range(0, 6000, 1, 2).selectExpr(
        "bigint(NULL) AS doc_id", "'ab' AS text"
    )
    sharded_df = assign_shards(docs, 3).select(
        "shard", "slot", "start_byte", spark_partition_id()
    )
    rows = sorted(sharded_df.collect())
    assert [row[:3] for row in rows] == [
        (*divmod(n, 2000), 10 * n) for n in range(6000)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 6000 / 3


def test_write_shards_preserves_order_and_extra_columns(spark, documents, out_dir):
    write_shards(documents([(n, "x" * 92) for n in range(6)]), out_dir, shards=3)
    shard_df = spark.read.parquet(f"{out_dir}/shard=1")
    assert format_rows(
        shard_df.select("slot", "doc_id", "size", "block", "`dotted.name`")
    ) == [
        "0 2 100 mine mine",
        "1 3 100 mine mine",
    ]


def test_texts_are_shuffled_once(documents):
    assert (
        plan_of(assign_shards(documents(EDGE_CASE_ROWS[:3]), 2)).count("Exchange") == 1
    )


def test_rejects_zero_shards(documents):
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(documents([]), 0)

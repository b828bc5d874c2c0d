"""Test the batch size limits and model caching that bound Python worker memory."""

import pyarrow as pa

from lotledger.llm.workers import BATCH_BYTES, map_batches, prepare_workers, resident
from tests.support import rows_of


def test_arrow_batches_respect_byte_limit(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    prepare_workers(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 9), 100000) AS text"
    )
    assert (
        max(rows_of(texts_df.mapInArrow(measure_batch_sizes, "size bigint")))[0]
        < 1.1 * BATCH_BYTES
    )


def test_value_exceeding_batch_size_is_not_split(spark):
    texts_df = spark.range(1, 6, numPartitions=1).selectExpr(
        "repeat('x', int(id * id)) AS text"
    )
    batches_df = map_batches(
        texts_df,
        lambda batch: {"lengths": [[*map(len, batch["text"].to_pylist())]]},
        "lengths array<bigint>",
        sized_by="text",
        batch_bytes=10,
    )
    assert rows_of(batches_df) == [([1, 4, 9],), ([16],), ([25],)]


def test_process_caches_only_most_recently_used_model():
    load_first = resident(lambda name: [name])
    load_second = resident(lambda name: [name])
    cached_model = load_first("a")
    assert load_first("a") is cached_model
    assert load_second("a") is not cached_model
    assert load_first("a") is not cached_model

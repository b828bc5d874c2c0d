"""On-disk storage for a tokenized corpus, with random access to tokens by position.

The token ids of all documents form a single stream ordered by ``doc_id``. The stream is split into
segments of whole documents, each encoded as a directly addressable code. Parquet is only used as a
container, so that the store works on any file system and Spark commits it safely on task retries::

    segments/   part, offset, doc_ids, lengths, code     one row per segment, uncompressed
    parts/      part, start, n_tokens                    one row per range partition; written last

A segment starts at position ``start + offset`` of the stream.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    size,
    spark_partition_id,
)

from lotledger.llm import addressable_codes
from lotledger.llm.addressable_codes import AddressableCode
from lotledger.llm.corpus import origin, text_hash, text_or_empty
from lotledger.llm.ragged import RaggedArray, lengths_to_offsets, iter_batch_slices
from lotledger.llm.tokenizer import make_text_encoder
from lotledger.llm.workers import (
    Columns,
    iter_bounded_batches,
    map_batches,
    prepare_workers,
)
from lotledger.operators.joins import broadcast_if_small

_SEGMENTS_SCHEMA = (
    "offset bigint, doc_ids array<bigint>, lengths array<bigint>, code binary"
)
_PARTS_SCHEMA = "part int, start bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_SCHEMA = "position bigint, doc_id bigint, token_id bigint"

# Bucket width, in tokens, for the range join between positions and segments.
_POSITION_BUCKET_SIZE = 1 << 18


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = 1 << 16,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids to a new store at ``path``.

    A null or empty text is stored as just ``end_id``. Null document ids sort first. Rows with a
    duplicate ``doc_id`` are all stored, shortest text first, and may span several partitions. A
    segment holds about ``segment_tokens`` tokens, or more if a single document exceeds that size.
    """
    spark = docs.sparkSession
    encode = make_text_encoder(tokenizer_path, end_id)
    sort_keys = ["doc_id", octet_length("text"), "text_hash"]
    prepare_workers(spark)
    (
        docs.select(
            col("doc_id").cast("bigint"), text_or_empty(), text_hash(), origin()
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: _encode_segments(batches, encode, segment_tokens),
            _SEGMENTS_SCHEMA,
        )
        .withColumn("part", spark_partition_id())
        .write.option("parquet.enable.dictionary", "false")
        .parquet(f"{path}/segments", compression="none")
    )
    # The unpartitioned window is safe: it has only one row per write task.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts.select("part", start.alias("start"), "n_tokens").write.parquet(
        f"{path}/parts"
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` for each stored document.

    The ids are little-endian unsigned 32-bit integers and include the end id.
    """

    def decode_documents(batch: pa.RecordBatch) -> Columns:
        lengths = RaggedArray.of_lists(batch["lengths"])
        offsets = lengths_to_offsets(lengths.values)
        segment_shifts = batch["first"].to_numpy() - offsets[lengths.starts]
        ids = np.concatenate(
            [AddressableCode(code).decode() for code in batch["code"].to_pylist()]
        )
        return {
            "doc_id": batch["doc_ids"].flatten(),
            "start": offsets[:-1] + segment_shifts[lengths.owners],
            "n_tokens": lengths.values,
            "ids": RaggedArray(ids, offsets).to_binaries(),
        }

    segments = _read_segments_with_positions(spark, path).drop("n_tokens")
    return map_batches(segments, decode_documents, _DOCUMENTS_SCHEMA, sized_by="code")


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``doc_id`` and ``token_id`` at each distinct ``position`` of the stream.

    Tokens are read through the rank directories without decoding whole segments. Null and
    out-of-range positions are dropped.
    """

    def look_up_tokens(batch: pa.RecordBatch) -> Columns:
        targets = RaggedArray.of_lists(batch["wanted"])
        lengths = RaggedArray.of_lists(batch["lengths"])
        segment_pos = RaggedArray(
            targets.values - batch["first"].to_numpy()[targets.owners], targets.offsets
        )
        codes = map(AddressableCode, batch["code"].to_pylist())
        ids = np.concatenate(
            [code.take(indices) for code, indices in zip(codes, segment_pos)]
        )
        offsets = lengths_to_offsets(lengths.values)
        batch_pos = segment_pos.values + offsets[lengths.starts][targets.owners]
        doc_indices = np.searchsorted(offsets, batch_pos, side="right") - 1
        return {
            "position": targets.values,
            "doc_id": batch["doc_ids"].flatten().take(doc_indices),
            "token_id": ids.astype(np.int64),
        }

    position = col("position").cast("bigint")
    requests = positions.groupBy(
        floor(position / _POSITION_BUCKET_SIZE).alias("stretch")
    ).agg(collect_set(position).alias("wanted"))
    first = col("first")
    last = col("first") + col("n_tokens") - 1
    buckets = sequence(
        floor(first / _POSITION_BUCKET_SIZE), floor(last / _POSITION_BUCKET_SIZE)
    )
    matched_segments = (
        _read_segments_with_positions(positions.sparkSession, path)
        .withColumn("stretch", explode(buckets))
        .join(broadcast_if_small(requests), "stretch")
        .withColumn("wanted", F.filter("wanted", lambda pos: pos.between(first, last)))
        .filter(size("wanted") > 0)
    )
    return map_batches(
        matched_segments, look_up_tokens, _TOKENS_SCHEMA, sized_by="code"
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], RaggedArray],
    segment_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode one partition's sorted documents into segments, tracking the running token offset."""
    tokens_written = 0
    for batch in iter_bounded_batches(batches, "text"):
        ids = encode(batch["text"])
        start_rows = [
            segment.start for segment in iter_batch_slices(ids.lengths, segment_tokens)
        ]
        boundaries = pa.array([*start_rows, len(ids)], pa.int32())
        segments = RaggedArray(ids.values, ids.offsets[boundaries.to_numpy()])
        columns = {
            "offset": tokens_written + segments.starts,
            "doc_ids": pa.ListArray.from_arrays(boundaries, batch["doc_id"]),
            "lengths": pa.ListArray.from_arrays(boundaries, pa.array(ids.lengths)),
            "code": pa.array(map(addressable_codes.encode, segments), pa.binary()),
        }
        yield pa.record_batch(columns)
        tokens_written += len(ids.values)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    segments = spark.read.schema(f"{_SEGMENTS_SCHEMA}, part int").parquet(
        f"{path}/segments"
    )
    token_count = aggregate(
        "lengths", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    return segments.withColumn("n_tokens", token_count)


def _read_segments_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read segments with their ``first`` token's position. ``parts`` has only one row per task."""
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").drop("n_tokens")
    segments = _read_segments(spark, path).join(broadcast(parts), "part")
    first = (col("start") + col("offset")).alias("first")
    return segments.select(first, "n_tokens", "doc_ids", "lengths", "code")

"""Helpers to read, sample and filter a corpus, and to locate its vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from lotledger.operators.joins import join_aggregate, broadcast_if_small

# Join key from filter decisions back to documents. The hash disambiguates duplicate ids.
ROW_KEY = ["doc_id", "text_hash"]

_SAMPLE_RESOLUTION = 1 << 52


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder, file_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def origin() -> Column:
    """Return the source partition id, used as a salt to spread out heavily duplicated rows.

    Unlike a row number, it is stable when a retried task reads its rows in a different order.
    """
    return spark_partition_id().alias("origin")


def in_sample(fraction: Column | float) -> Column:
    """Return a predicate sampling ``fraction`` of documents by id, independent of partitioning."""
    bucket = pmod(xxhash64("doc_id", lit("sample")), lit(_SAMPLE_RESOLUTION))
    return bucket / _SAMPLE_RESOLUTION < fraction


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions`` (``ROW_KEY``, ``kept``), preserving all their columns.

    Rows with the same id and text are deduplicated to one if only some of them are marked as kept.
    The text is not shuffled as long as the keys to remove are few enough to broadcast.
    """
    decisions_by_key = decisions.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("stays"), bool_and("kept").alias("untouched")
    )
    affected_keys = broadcast_if_small(
        decisions_by_key.filter(~col("untouched")).drop("untouched")
    )
    keyed_docs = docs.select("doc_id", text_hash(), struct("*").alias("document"))
    filtered = join_aggregate(keyed_docs, affected_keys, ROW_KEY, "left_anti")
    duplicate_keys = affected_keys.filter("stays")
    if not duplicate_keys.isEmpty():
        filtered = filtered.union(
            join_aggregate(
                keyed_docs, duplicate_keys, ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return filtered.select("document.*")

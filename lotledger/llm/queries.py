"""Queries that run each operator on a directory's full corpus with production settings.

The results are manifests: large outputs such as texts and token ids are represented by checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    lit,
    size,
    transform,
)

from lotledger.llm.corpus import (
    read_documents,
    read_embeddings,
    vocabulary_path,
    text_or_empty,
)
from lotledger.llm.exact_dedup import find_exact_duplicates
from lotledger.llm.language import identify_languages, train_language_model
from lotledger.llm.license_scan import scan_licenses
from lotledger.llm.near_dedup import find_near_duplicates
from lotledger.llm.packing import tokenize_into_pieces, pack_pieces
from lotledger.llm.piece_sampling import sample_pieces
from lotledger.llm.randomness import generate_training_samples, train_randomness_model
from lotledger.llm.sharding import assign_shards
from lotledger.llm.token_store import read_token_documents, write_token_store
from lotledger.llm.top_k import quantise_embeddings, top_inner_products
from lotledger.sources.scratch import create_scratch_dir

__all__ = [
    "document_languages",
    "document_licenses",
    "exact_copies",
    "near_copies",
    "nearest_embeddings",
    "packing_manifest",
    "sampled_segmentations",
    "shard_manifest",
    "token_store_manifest",
]

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 2048


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences."""
    return scan_licenses(read_documents(spark, data_dir))


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Return each document's shard assignment, with shards balanced by byte size.

    ``grown_shard`` is null because, with this strategy, adding a shard moves every boundary.
    """
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), shards
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "start_byte",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece after packing."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sampled_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample one segmentation per document, with a round-trip decoding check."""
    model_path = vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    return sample_pieces(read_documents(spark, data_dir), model_path, seed=seed)


def token_store_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read it back to build a document manifest."""
    path = f"{out_dir or create_scratch_dir(spark)}/tokens"
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    write_token_store(read_documents(spark, data_dir), path, tokenizer_path, end_id=2)
    stored_docs = read_token_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    held_out = fold.eqNullSafe(1).alias("held_out")
    model = train_language_model(
        docs.filter(~held_out), vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top ``k`` embeddings by inner product for each id divisible by ``query_every``."""
    vectors = quantise_embeddings(read_embeddings(spark, data_dir), scale=1024)
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate group, at 85% similarity of three-word shingles."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )
    return groups.drop("text_hash")


def _count_spans(kind: str) -> Column:
    return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")

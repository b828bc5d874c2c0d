"""Pipeline that turns raw documents into packed training sequences.

Each stage processes the full output of the previous stage. Results are written to Parquet and read
back, so losing an executor never recomputes more than part of one stage.

All stages process texts without truncation and return no rows for empty input. All but the last
preserve their input columns, regardless of column names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from lotledger.llm.corpus import read_documents, vocabulary_path, text_or_empty
from lotledger.llm.exact_dedup import drop_exact_duplicates
from lotledger.llm.language import filter_by_language_score, train_language_model
from lotledger.llm.near_dedup import drop_near_duplicates
from lotledger.llm.packing import tokenize_into_pieces, pack_pieces
from lotledger.llm.queries import PIECE_MODEL_FILE, SEQUENCE_TOKENS, WORD_TOKENIZER_FILE
from lotledger.llm.randomness import generate_training_samples, train_randomness_model
from lotledger.llm.secret_scan import redact_secrets
from lotledger.sources.scratch import releasing_checkpoints, create_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and keep confidently classified rows.

    Rows with a null ``lang`` are excluded from training but still scored. Texts that are null or
    have no letters are dropped, as are all rows if none is labelled. Duplicate rows are kept or
    dropped together.
    """
    return filter_by_language_score(
        docs, train_language_model(docs, vocabulary_path(PIECE_MODEL_FILE))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 similarity).

    Texts that are null or have no words are always kept. Other identical rows are reduced to one.
    Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust ``n_chars`` by the change in length.

    No rows are dropped. Rows without secrets, including null or empty texts, are unchanged.
    """
    model = train_randomness_model(generate_training_samples(docs))
    length = F.length(text_or_empty())
    redacted = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - length), model
    )
    return redacted.withColumn("n_chars", col("n_chars") + length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence.

    A null or empty text yields one piece containing the end token id. Duplicate rows are packed
    separately.
    """
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(WORD_TOKENIZER_FILE), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a new table, named after the stage, to ``out_dir`` (by default a shared
    scratch directory).
    """
    out_dir = out_dir or create_scratch_dir(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with releasing_checkpoints():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs

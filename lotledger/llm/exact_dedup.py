"""Exact deduplication by full-text comparison, with salting to spread large groups across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotledger.llm.corpus import (
    ROW_KEY,
    filter_kept_documents,
    origin,
    text_hash,
    text_or_empty,
)
from lotledger.operators.joins import join_aggregate, broadcast_if_small
from lotledger.sources.scratch import checkpoint

# Matches any run of ASCII whitespace except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(docs: DataFrame, rows_per_salt: int = 512) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Among texts that are equal after whitespace normalisation, the one with the smallest id is
    kept. Duplicates are aggregated in three stages: within each task, in salted groups of about
    ``rows_per_salt`` rows per digest, and across all salts of a digest. Every stage groups by the
    full text, so a hash collision can't merge different documents.

    Null text is treated as empty, and null ids sort last. Duplicate input rows are each counted
    and returned, and exactly one row per group is kept.
    """
    return _compute_dedup_decisions(docs, rows_per_salt).drop("text_hash")


def drop_exact_duplicates(docs: DataFrame, rows_per_salt: int = 512) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all their columns."""
    return filter_kept_documents(docs, _compute_dedup_decisions(docs, rows_per_salt))


def _compute_dedup_decisions(docs: DataFrame, rows_per_salt: int) -> DataFrame:
    texts = docs.select(
        "doc_id", text_hash(), origin(), normalised_text().alias("content")
    )
    texts = texts.withColumn("digest", _digest(col("content")))
    salted_groups = checkpoint(_build_salted_groups(texts, rows_per_salt))
    members = _merge_salted_groups(salted_groups).select(
        "*", posexplode("members").alias("place", "member")
    )
    return members.select(
        "member.doc_id",
        "member.text_hash",
        "keep_id",
        "group_size",
        (col("holds_keeper") & (col("place") == 0)).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def _digest(content: Column) -> Column:
    return sha2(content, 256)


def _build_salted_groups(texts: DataFrame, rows_per_salt: int) -> DataFrame:
    """Collect sorted ``members`` per text and salt, scaling a digest's salt count with its rows.

    Partial aggregation provides the map-side stage: a task shuffles each text once per salt. The
    text is retained for the next stage only if its digest has multiple salts. The salt also hashes
    the row's origin, so a heavily repeated id is split the same way as the input.
    """
    salt_counts = texts.groupBy("digest").agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    skewed_digests = broadcast_if_small(salt_counts.filter(col("salts") > 1))
    row_hash = xxhash64("doc_id", "origin")
    salt = coalesce(pmod(row_hash, col("salts")), lit(-1)).alias("salt")
    member = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    return (
        texts.join(skewed_digests, "digest", "left")
        .groupBy("digest", salt, "content")
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("content", when(col("salt") >= 0, col("content")))
    )


def _merge_salted_groups(salted_groups: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to each group, aggregated over all salts of its text."""
    first_member = col("members")[0]
    member_count = size("members").cast("bigint")
    single_salt_groups = salted_groups.filter(col("salt") < 0).withColumns(
        {
            "keep_id": first_member["doc_id"],
            "group_size": member_count,
            "best_salt": col("salt"),
        }
    )
    multi_salt_groups = salted_groups.filter(col("salt") >= 0)
    totals = multi_salt_groups.groupBy("digest", "content").agg(
        F.min(first_member["doc_id"]).alias("keep_id"),
        F.sum(member_count).alias("group_size"),
        min_by("salt", first_member).alias("best_salt"),
    )
    groups = single_salt_groups.unionByName(
        join_aggregate(multi_salt_groups, totals, ["digest", "content"])
    )
    contains_kept_row = (col("salt") == col("best_salt")).alias("holds_keeper")
    return groups.select(
        "digest", "members", "keep_id", "group_size", contains_kept_row
    )

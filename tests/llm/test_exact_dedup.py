"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import length, size

from lotledger.llm import exact_dedup
from lotledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lotledger.llm.queries import exact_copies
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, nulls_last
from tests.support import assert_matches_statement, rows_of

WHITESPACE_VARIANTS = [" ", "  ", "\t", "\r\n", " \x0b\x0c", "\u00a0", "\x1f", ""]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (i, f"a{WHITESPACE_VARIANTS[i % len(WHITESPACE_VARIANTS)]}b")
        for i in range(160)
    ),
    (200, "A b"),
    (201, "a b "),
    (202, LONG_TEXT.replace(" ", "\n")),
    (203, LONG_TEXT + "."),
]


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=nulls_last),
            len(ids),
            rank == 0,
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=nulls_last))
    )


def test_salts_large_group_and_keeps_one_row(documents, written):
    result_df = find_exact_duplicates(documents(ROWS), rows_per_salt=5)
    assert Counter(rows_of(result_df)) == reference_exact_dedup(ROWS)
    assert written[-1].agg(F.max(size("members"))).first()[0] <= 15


def test_salts_large_group_of_identical_rows(spark, written):
    docs = spark.range(0, 1600, 1, 16).selectExpr("7L AS doc_id", "'a copy' AS text")
    result_df = find_exact_duplicates(docs, rows_per_salt=5)
    assert Counter(rows_of(result_df)) == reference_exact_dedup([(7, "a copy")] * 1600)
    assert written[-1].agg(F.max(size("members"))).first()[0] <= 200


def test_hash_collisions_do_not_merge_distinct_texts(documents, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: (length(text) % 2).cast("string")
    )
    result_df = find_exact_duplicates(documents(ROWS), rows_per_salt=40).drop(
        "text_sha256"
    )
    assert Counter(rows_of(result_df)) == Counter(
        row[:4] for row in reference_exact_dedup(ROWS).elements()
    )


def test_drop_duplicates_keeps_one_complete_row_per_text(documents):
    rows = [
        *ROWS,
        (7, "a text of its own under a repeated id"),
        (300, "c d"),
        (300, "c\td"),
    ]
    docs = documents(rows)
    deduped_rows = rows_of(drop_exact_duplicates(docs))
    assert set(deduped_rows) <= set(rows_of(docs))
    expected = Counter(
        doc_id for doc_id, _, _, is_kept, _ in reference_exact_dedup(rows) if is_kept
    )
    assert Counter(row[0] for row in deduped_rows) == expected


def test_sample_corpus_matches_sql(spark, sample_dirs):
    data_dir = sample_dirs["medium"]
    assert_matches_statement(
        exact_copies(spark, data_dir), data_dir, "llm/exact_copies"
    )

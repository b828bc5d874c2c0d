"""Test the pipeline on a corpus with one case per stage. The leaked credential is fake."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import STAGES, run_pipeline
from lotledger.llm.corpus import read_documents
from lotledger.llm.queries import WORD_TOKENIZER_FILE
from lotledger.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, generate_text
from tests.support import rows_of

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 10)
]
UNKNOWN_LANGUAGE_DOC = (100, "Совершенно другой язык, которого никто не учил.", None)
EXACT_DUPLICATE_DOC = (101, CLEAN_DOCS[0][1].replace(" ", "\n "), "ka")
NEAR_DUPLICATE_DOC = (102, f"{CLEAN_DOCS[3][1]} kakita tomura", "ka")
LEAKED_SECRET_DOC = (
    103,
    f"{generate_text('leak', 50)} password = 'not-a-real-one'",
    "ka",
)


@pytest.fixture(scope="module")
def data_dir(corpus_dir) -> str:
    return corpus_dir(
        [
            *CLEAN_DOCS,
            UNKNOWN_LANGUAGE_DOC,
            EXACT_DUPLICATE_DOC,
            NEAR_DUPLICATE_DOC,
            LEAKED_SECRET_DOC,
            *EDGE_CASE_ROWS,
        ]
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory) -> list:
    """Return the input and each stage's output, asserting that no checkpoints are left behind."""
    out_dir = tmp_path_factory.mktemp("stages")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    checkpoints = set(checkpoint_dir.glob("*/rows"))
    run_pipeline(spark, data_dir, out_dir=str(out_dir))
    assert set(checkpoint_dir.glob("*/rows")) == checkpoints
    stage_outputs = (spark.read.parquet(str(out_dir / name)) for name, _ in STAGES)
    return [read_documents(spark, data_dir), *stage_outputs]


def test_each_filter_drops_only_its_target_document(tables):
    ids = [{doc_id for (doc_id,) in rows_of(docs.select("doc_id"))} for docs in tables]
    dropped = [
        (before - after) & set(range(200)) for before, after in zip(ids, ids[1:])
    ]
    assert dropped == [
        {UNKNOWN_LANGUAGE_DOC[0]},
        {EXACT_DUPLICATE_DOC[0]},
        {NEAR_DUPLICATE_DOC[0]},
        set(),
        set(),
    ]


def test_schema_is_preserved_and_only_leaked_secret_is_redacted(tables):
    assert all(docs.dtypes == tables[0].dtypes for docs in tables[:-1])
    (changed_row,) = set(rows_of(tables[-2])) - set(rows_of(tables[0]))
    redacted = LEAKED_SECRET_DOC[1].replace("not-a-real-one", "<SECRET>")
    assert changed_row[:5] == (
        LEAKED_SECRET_DOC[0],
        redacted,
        "ka",
        None,
        len(redacted),
    )


def test_token_chunks_cover_all_retained_documents(tables, plain_encoder):
    encode = plain_encoder(WORD_TOKENIZER_FILE)
    expected = Counter()
    for doc_id, text in rows_of(tables[-2].select("doc_id", "text")):
        ids = np.array([*encode(text), 0], "<u4")
        expected.update(
            (doc_id, start, ids[start:][:2048].tobytes())
            for start in range(0, len(ids), 2048)
        )
    assert Counter(rows_of(tables[-1].select("doc_id", "start", "ids"))) == expected


def test_secret_scan_leaves_rows_without_secrets_unchanged(spark, documents):
    docs = documents(EDGE_CASE_ROWS).replace(7, 99, "n_chars")
    assert rows_of(dict(STAGES)["secret_scan"](spark, docs, "")) == rows_of(docs)


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir):
    assert run_pipeline(spark, corpus_dir([])).isEmpty()

"""Test language identification by training on labelled texts and evaluating on unseen ones."""

from zlib import crc32

import pyarrow.parquet as pq
import pytest

from lotledger.llm import language
from lotledger.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from lotledger.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, generate_text
from tests.support import rows_of

LANGUAGES = [*SYLLABLES]
UNKNOWN_LANGUAGE_TEXTS = [
    "Совершенно другой язык, которого никто не учил.",
    "这是一种完全不同的语言。",
]


@pytest.fixture(scope="module")
def model(documents, piece_model):
    """Train a model on an imbalanced corpus where one language has 90% of the documents."""
    langs = [LANGUAGES[0]] * 180 + LANGUAGES[1:] * 10
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    invalid_rows = [
        (-1, None, LANGUAGES[1]),
        (None, "", LANGUAGES[2]),
        (-2, UNKNOWN_LANGUAGE_TEXTS[0], None),
    ]
    return train_language_model(
        documents(rows + invalid_rows), piece_model, documents_per_language=30
    )


def test_classifies_unseen_short_texts_regardless_of_label(documents, model):
    rows = [
        (n, generate_text(("new", n), 4, LANGUAGES[n % 3]), "ka") for n in range(90)
    ]
    predictions = rows_of(identify_languages(documents(rows), model))
    assert [lang for _, lang, _ in predictions] == LANGUAGES * 30
    assert all(0.99 < score <= 1 for *_, score in predictions)


def test_classifies_each_edge_case_row_on_its_full_text(documents, model):
    mixed_row = (
        1,
        f"{generate_text(1, 20_000, 'ka')} {generate_text(1, 60_000, 'su')}",
    )
    predictions = rows_of(
        identify_languages(documents([*EDGE_CASE_ROWS, mixed_row]), model)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (-4, -3, -2, -1, None)
    ]
    assert {(-6, "ka", 1.0), (1, "su", 1.0)} <= set(predictions)
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_filter_drops_unknown_languages_and_preserves_other_rows(documents, model):
    mixed_text = f"{generate_text(1, 30, 'su')} {UNKNOWN_LANGUAGE_TEXTS[0]}"
    docs = documents(
        enumerate(
            [
                generate_text(1, 1, "lö"),
                mixed_text,
                *UNKNOWN_LANGUAGE_TEXTS,
                "404",
                None,
            ]
        )
    )
    assert rows_of(filter_by_language_score(docs, model)) == rows_of(docs)[:2]


def test_model_trained_without_labels_predicts_undetermined(documents, piece_model):
    docs = documents([(1, "kakita")])
    empty_model = train_language_model(docs, piece_model)
    assert rows_of(identify_languages(docs, empty_model)) == [(1, "und", 0.0)]


def test_rejects_too_many_distinct_labels(documents, piece_model, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            documents((1, "kakita", lang) for lang in LANGUAGES), piece_model
        )


def test_holdout_predictions_are_accurate_despite_wrong_labels(
    spark, sample_dirs, corpus_dir
):
    docs = pq.read_table(f"{sample_dirs['medium']}/documents.parquet").to_pylist()
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if crc32(b"%d" % doc["doc_id"]) % 3 == 1
    }
    rows = [
        (d["doc_id"], d["text"], "xx" if d["doc_id"] in labels else d["lang"])
        for d in docs
    ]
    predictions = rows_of(document_languages(spark, corpus_dir(rows)))
    holdout_predictions = {
        doc_id: lang for doc_id, held_out, lang, _ in predictions if held_out
    }
    assert len(predictions) == len(docs) and holdout_predictions.keys() == labels.keys()
    assert "xx" not in holdout_predictions.values()
    assert len(holdout_predictions.items() & labels.items()) >= 0.98 * len(labels)

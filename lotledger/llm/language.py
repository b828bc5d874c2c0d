"""Language identification using unigram models over a fixed SentencePiece vocabulary.

Each language has its own distribution over pieces. A text's likelihood under a language is summed
over all segmentations, which avoids bias towards any one language's segmentation. An additional
uniform model represents all languages not seen in training.
"""

import uuid
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct
from pyspark.sql.types import StructType

from lotledger.llm.corpus import in_sample, text_or_empty
from lotledger.llm.expressions import constant_array
from lotledger.llm.lattice import Lattice, Vocabulary, shared_vocabulary
from lotledger.llm.ragged import RaggedArray
from lotledger.llm.words import WordCache
from lotledger.llm.workers import Columns, map_batches, resident
from lotledger.sources.scratch import checkpoint

UNDETERMINED = "und"

# The model is sent to every task, so label columns with more distinct values are rejected.
MAX_LANGUAGES = 512

# Interpolation weight of the distribution pooled across languages. It makes a piece unseen in
# training equally unlikely in every language, regardless of how little training text each had.
_SMOOTHING_MASS = 0.01

# Prior odds that a text is in a language not seen in training.
_UNKNOWN_LANGUAGE_ODDS = 0.001

_LETTER_PATTERN = r"\p{L}"
_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (from document proportions) and piece log-probabilities.

    Both have an extra final entry for unknown languages.
    """

    vocabulary: bytes = field(compare=False, repr=False)
    languages: tuple[str, ...]
    log_priors: np.ndarray = field(compare=False)
    # One row per piece and one column per language.
    log_probabilities: np.ndarray = field(compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4)


def train_language_model(
    labelled: DataFrame,
    model_path: str,
    documents_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit the piece probabilities of each ``lang`` by expectation maximisation.

    ``model_path`` points to a SentencePiece model; only its pieces are used. Languages with more
    than ``documents_per_language`` documents are downsampled to about that many using a hash of
    ``doc_id``. Rows with a null ``lang`` or no text contribute no piece counts.
    """
    vocabulary = Path(model_path).read_bytes()
    labelled = labelled.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    language_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    doc_counts = np.array(list(language_counts.values()), float)
    piece_counts = np.zeros((shared_vocabulary(vocabulary).size, len(language_counts)))
    if not language_counts:
        return LanguageModel(vocabulary, (), doc_counts, piece_counts)

    language_id = (
        array_position(lit(list(language_counts)), col("lang")).cast("int") - 1
    )
    fraction = constant_array(documents_per_language / doc_counts, "double")[
        language_id
    ]
    sample = labelled.filter(in_sample(fraction)).select(
        language_id.alias("language"), text_or_empty()
    )
    word_counts = checkpoint(_count_words(sample, vocabulary))
    for _ in range(iterations):
        piece_counts = _expected_counts(
            word_counts, vocabulary, _smoothed_log_probs(piece_counts)
        )
    log_priors = np.log([*doc_counts / doc_counts.sum(), _UNKNOWN_LANGUAGE_ODDS])
    uniform_log_probs = np.full(len(piece_counts), -np.log(len(piece_counts)))
    log_probabilities = np.column_stack(
        [_smoothed_log_probs(piece_counts), uniform_log_probs]
    )
    return LanguageModel(
        vocabulary, tuple(language_counts), log_priors, log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its predicted language ``lang_pred`` and probability ``score``.

    Predictions depend only on the text. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. A text in an unseen language gets the
    closest known one, with a score near 0. Ties are broken alphabetically. Rows are scored
    independently, including those with null or duplicate ids.
    """
    return _predict_languages(docs.select("doc_id", text_or_empty()), ["doc_id"], model)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep documents whose detected language scores at least ``min_score``, columns unchanged."""
    rows = docs.select(
        struct("*").withField("text", lit("")).alias("rest"), text_or_empty()
    )
    return (
        _predict_languages(rows, rows.columns, model)
        .filter((col("lang_pred") != UNDETERMINED) & (col("score") >= min_score))
        .select(col("rest").withField("text", col("text")).alias("document"))
        .select("document.*")
    )


def _predict_languages(
    rows: DataFrame, passthrough_cols: list[str], model: LanguageModel
) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``lang_pred`` and ``score`` of each row's text."""

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        predicted_ids = np.full(len(batch), len(model.languages))
        scores = np.zeros(len(batch))
        if model.languages:
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            log_posteriors = _log_posterior(model, RaggedArray.of_bytes(batch["text"]))[
                has_letter, :-1
            ]
            predicted_ids[has_letter] = log_posteriors.argmax(axis=1)
            scores[has_letter] = np.exp(log_posteriors.max(axis=1))
        labels = pa.array([*model.languages, UNDETERMINED])
        predictions = {"lang_pred": labels.take(predicted_ids), "score": scores}
        return {name: batch[name] for name in passthrough_cols} | predictions

    schema = StructType([rows.schema[name] for name in passthrough_cols])
    schema.add("lang_pred", "string").add("score", "double")
    flagged = rows.withColumn("has_letter", col("text").rlike(_LETTER_PATTERN))
    return map_batches(flagged, predict_batch, schema, sized_by="text")


def _log_posterior(model: LanguageModel, texts: RaggedArray) -> np.ndarray:
    """Compute each text's log posterior per language. The last column is for unknown languages."""
    vocabulary, word_cache = _word_likelihoods(model)
    words, occurrences = vocabulary.words(texts)
    word_log_likelihoods = word_cache.look_up(words).values.reshape(
        -1, len(model.log_priors)
    )
    log_joint = np.tile(model.log_priors, (len(texts), 1))
    non_empty = np.flatnonzero(occurrences.lengths)
    for language_id, log_likelihoods in enumerate(
        np.ascontiguousarray(word_log_likelihoods.T, float)
    ):
        occurrence_scores = log_likelihoods.take(occurrences.values)
        log_joint[non_empty, language_id] += np.add.reduceat(
            occurrence_scores, occurrences.starts[non_empty]
        )
    return log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)


@resident
def _word_likelihoods(model: LanguageModel) -> tuple[Vocabulary, WordCache]:
    """Return the vocabulary and a lazily populated cache of per-language word log-likelihoods."""
    vocabulary = Vocabulary(model.vocabulary)

    def score_words(words: RaggedArray) -> RaggedArray:
        lattice = Lattice(vocabulary, words)
        log_likelihoods = lattice.log_likelihoods(model.log_probabilities)
        return RaggedArray(
            log_likelihoods.ravel(), len(model.log_priors) * np.arange(len(words) + 1)
        )

    return vocabulary, WordCache(score_words, np.dtype(np.float32))


def _count_words(sample: DataFrame, vocabulary: bytes) -> DataFrame:
    """Count the occurrences of each ``word`` per ``language``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, occurrences = shared_vocabulary(vocabulary).words(
            RaggedArray.of_bytes(batch["text"])
        )
        occurrence_languages = batch["language"].to_numpy()[occurrences.owners]
        packed_keys = (
            occurrences.values.astype(np.int64) * MAX_LANGUAGES + occurrence_languages
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        word_ids, language_ids = np.divmod(packed_keys, MAX_LANGUAGES)
        return {
            "language": language_ids,
            "word": words.take(word_ids).to_binaries(),
            "count": counts,
        }

    schema = "language bigint, word binary, count bigint"
    partial_counts = map_batches(sample, count_batch, schema, sized_by="text")
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_counts(
    word_counts: DataFrame, vocabulary: bytes, log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""

    def run_e_step(batch: pa.RecordBatch) -> Columns:
        language_ids = batch["language"].to_numpy()
        words = RaggedArray.of_bytes(batch["word"])
        flat_indices, counts = [], []
        for language_id in np.unique(language_ids):
            row_indices = np.flatnonzero(language_ids == language_id)
            lattice = Lattice(shared_vocabulary(vocabulary), words.take(row_indices))
            expected = lattice.expected_counts(
                log_weights[:, language_id], batch["count"].to_numpy()[row_indices]
            )
            pieces = np.flatnonzero(expected)
            flat_indices.append(pieces * log_weights.shape[1] + language_id)
            counts.append(expected[pieces])
        return {"cell": np.concatenate(flat_indices), "count": np.concatenate(counts)}

    schema = "cell bigint, count double"
    partial_counts = map_batches(
        word_counts, run_e_step, schema, sized_by="word", batch_bytes=_LATTICE_BYTES
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros_like(log_weights)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed log-probabilities. All-zero counts give a uniform distribution."""
    pooled_counts = counts.sum(axis=1, keepdims=True) + 1
    pooled_probs = pooled_counts / pooled_counts.sum()
    language_probs = (counts + pooled_probs) / (counts.sum(axis=0) + 1)
    return np.log(
        (1 - _SMOOTHING_MASS) * language_probs + _SMOOTHING_MASS * pooled_probs
    )

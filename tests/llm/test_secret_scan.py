"""Secret scanning tests and a Python regex reference implementation. All credentials are fake."""

import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters, digits

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotledger.llm.corpus import read_documents
from lotledger.llm.randomness import generate_training_samples, train_randomness_model
from tests.llm.corpus import read_document_texts
from tests.support import rows_of

pytestmark = pytest.mark.concurrent

KEY = "q7ZxK2vB9mWp4LcR8tYh3NdF6sJg"
HEX = "0123456789abcdef01234567"

# Secret type -> (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: \"'\n😀é.",
    "token",
    "API_Key",
    "apikey",
    "PassWd=",
    "ſecret=",
    "to\u212aen=",
]
FRAGMENTS += ["secret:", "AKIA", "ABCD1234", "AKIA" * 4, "abc", HEX[:12], HEX[:23]]


@pytest.fixture(scope="module")
def model(spark, sample_dirs):
    return train_randomness_model(
        generate_training_samples(read_documents(spark, sample_dirs["small"]))
    )


def reference_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans_text = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        doc_id,
        *(counts[kind] for kind in SECRET_PATTERNS),
        sha256(spans_text.encode()).hexdigest(),
        spans_text,
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, sample_dirs, model):
    rng = random.Random(1)
    corpus_text = " ".join(
        text for _, text in read_document_texts(sample_dirs["medium"])[-200:]
    )
    words = re.findall(r"\b[a-z]{4,}\b", corpus_text)
    identifiers = [
        rng.choice(["", "_", "-", "/"]).join(rng.sample(words, 4)) for _ in range(300)
    ]
    identifiers += ["".join(map(str.title, rng.sample(words, 4))) for _ in range(100)]
    identifiers += ["-" * 40, "A" * 40, "2020-09-27_10-00-00"]
    keys = ["".join(rng.choices(ascii_letters + digits, k=24)) for _ in range(300)]
    tokens_df = spark.createDataFrame(pa.table({"token": identifiers + keys}))
    flagged = {
        token for (token,) in rows_of(tokens_df.filter(model.is_random(col("token"))))
    }
    assert not flagged.intersection(identifiers)
    assert len(flagged) >= 0.98 * len(keys)


def test_single_class_training_data_yields_zero_log_ratios(spark):
    samples = pa.table(
        {"sample": [KEY, None, "plain"], "is_random": [True, False, None]}
    )
    assert not any(train_randomness_model(spark.createDataFrame(samples)).log_ratios)

from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from lotledger.llm.corpus import read_documents, vocabulary_path
from lotledger.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import write_documents


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a factory that writes rows as the documents table of a new temp directory."""
    return lambda rows, **options: write_documents(
        tmp_path_factory.mktemp("docs"), rows, **options
    )


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    """Return a factory that builds a documents DataFrame from rows."""
    return lambda rows, **options: read_documents(spark, corpus_dir(rows, **options))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return vocabulary_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def plain_encoder():
    """Return a factory for reference encoders that pass a whole text directly to ``tokenizers``."""

    @cache
    def load_encoder(file_name: str) -> Callable[[str | None], list[int]]:
        tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder

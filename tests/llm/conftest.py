import pytest
from tokenizers import Tokenizer

from paged_events.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    tokenizer_file,
)


@pytest.fixture(scope="session")
def byte_file() -> str:
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_file() -> str:
    return tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer(byte_file) -> Tokenizer:
    return Tokenizer.from_file(byte_file)


@pytest.fixture(scope="session")
def word_tokenizer(word_file) -> Tokenizer:
    return Tokenizer.from_file(word_file)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_folder) -> dict[int, str]:
    return dict(
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )

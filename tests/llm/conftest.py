import pytest

from clicktrail.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer_file():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model_file():
    return resolve_tokenizer_path(PIECE_MODEL)

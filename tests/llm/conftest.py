import pytest

from playmart.llm.bpe import Tokenizer
from playmart.llm.queries import read_tokenizer
from tests.llm.corpora import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return read_tokenizer()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(params=["realistic", "odd_without_broadcasts", "empty"])
def corpus(request, tmp_path) -> str:
    if request.param == "realistic":
        return request.getfixturevalue("sample")
    if request.param == "empty":
        return write_corpus(tmp_path)
    request.getfixturevalue("no_broadcast")
    return request.getfixturevalue("odd_corpus")

import pytest
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_documents(),
        make_edge_case_pages(),
    )

import pytest

from chainframe.llm import sharding
from tests.llm.corpus import make_edge_case_documents, make_random_text, write_folder


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    rows = make_edge_case_documents()
    sources = ["b", "a", None, "é", ""]
    return write_folder(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[(*row, sources[len(row[1] or "") % 5]) for row in rows],
        labels=[
            (5, 1),
            (5, 1),
            (7, 1),
            (10, 1),
            (11, 0),
            (11, 1),
            (12, None),
            (None, 0),
            (1, 0),
        ],
        benchmark=[
            (1, make_random_text("other", 30)),
            (1, make_random_text("other", 30)),
            (None, None),
            (2, ""),
        ],
        pages=[
            (doc_id, None if doc_id == 5 else "http://a.test/", text)
            for doc_id, text in rows
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def granted_moves(monkeypatch):
    """Record the shard moves that label propagation accepts during the test, in iteration order."""
    moves = []
    original_within_quotas = sharding._within_quotas

    def spy_within_quotas(candidate_moves, quotas):
        granted_df = original_within_quotas(candidate_moves, quotas)
        moves.extend(granted_df.collect())
        return granted_df

    monkeypatch.setattr(sharding, "_within_quotas", spy_within_quotas)
    return moves

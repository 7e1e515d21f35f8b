import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chainframe.llm.automaton import SuffixAutomaton
from chainframe.llm.words import LOWER_CASE, TokenizedTexts, iter_batch_slices
from tests.llm.corpus import lower_ascii, split_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text(" \t\n\x0b\x00aAÉ漢 ", max_size=40), max_size=6
)
passages = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=12), min_size=1, max_size=4
)


@deterministic_settings
@given(texts_strategy)
def test_word_hashes_match_iff_words_are_equal(batch):
    tokenized = TokenizedTexts(pa.array(batch, pa.string()), LOWER_CASE)
    expected = [split_words(lower_ascii(text)) for text in batch]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@deterministic_settings
@given(texts_strategy)
def test_selected_words_are_joined_by_single_space(batch):
    tokenized = TokenizedTexts(pa.array(batch, pa.string()))
    joined = tokenized.joined(tokenized.ends - tokenized.starts != 2).to_pylist()
    assert joined == [
        " ".join(w for w in split_words(text) if len(w.encode()) != 2) for text in batch
    ]


def test_slices_cover_batch_without_splitting_texts():
    batch = pa.array(["aaaa", None, "bbbb", "c" * 30, "d"])
    assert [
        batch[batch_slice].to_pylist() for batch_slice in iter_batch_slices(batch, 8)
    ] == [
        ["aaaa", None, "bbbb"],
        ["c" * 30],
        ["d"],
    ]


@deterministic_settings
@given(passages, passages)
def test_matching_statistics_equal_brute_force_search(reference, streamed):
    def flatten(rows):
        return np.array(sum(rows, []), np.uint64), np.array([len(row) for row in rows])

    def find_matching_passages(tokens):
        return [
            index for index, row in enumerate(reference) if bytes(tokens) in bytes(row)
        ]

    automaton = SuffixAutomaton.build(*flatten(reference))
    lengths, states = automaton.matching_statistics(*flatten(streamed))
    prefixes = [row[: end + 1] for row in streamed for end in range(len(row))]
    for prefix, length, first_passage in zip(
        prefixes, lengths, automaton.first_passages(states, 2)
    ):
        assert length == max(
            len(prefix) - i
            for i in range(len(prefix) + 1)
            if find_matching_passages(prefix[i:])
        )
        assert length < 2 or first_passage == find_matching_passages(prefix[-2:])[0]
    assert len(automaton.links) <= 2 * len(flatten(reference)[0])

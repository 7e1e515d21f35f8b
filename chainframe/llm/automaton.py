"""A suffix automaton over words, stored as flat arrays so that it can be broadcast."""

from typing import NamedTuple

import numpy as np

from chainframe.llm.arrays import counts_to_offsets


class SuffixAutomaton(NamedTuple):
    """Accepts every word-level substring of the indexed passages.

    Indexing n words produces fewer than 2n states and 3n transitions.
    """

    # Sorted distinct word hashes; a word's index in this array is its symbol.
    vocabulary: np.ndarray
    # Sorted transition keys (``state * len(vocabulary) + symbol``) and their target states.
    moves: np.ndarray
    targets: np.ndarray
    # Per state: suffix link, longest substring length, and first passage containing its substrings.
    links: np.ndarray
    lengths: np.ndarray
    passages: np.ndarray

    @classmethod
    def build(cls, word_hashes: np.ndarray, counts: np.ndarray) -> "SuffixAutomaton":
        """Index passages of ``counts`` words each, concatenated in ``word_hashes``."""
        vocabulary, symbols = np.unique(word_hashes, return_inverse=True)
        transitions: list[dict[int, int]] = [{}]
        links, lengths, passages = [-1], [0], [0]

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the target state, cloning it unless its length is ``lengths[state] + 1``."""
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            passages.append(passages[target])
            links[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
            return clone

        for passage_index, passage in enumerate(
            np.split(symbols, np.cumsum(counts)[:-1])
        ):
            last = 0
            for symbol in passage.tolist():
                if symbol in transitions[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                passages.append(passage_index)
                while (
                    state >= 0 and transitions[state].setdefault(symbol, last) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, symbol)

        source_states = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        keys = source_states * len(vocabulary) + [
            symbol for edges in transitions for symbol in edges
        ]
        targets = np.array(
            [target for edges in transitions for target in edges.values()], np.int32
        )
        order = np.argsort(keys)
        state_arrays = np.array([links, lengths, passages], np.int32)
        return cls(vocabulary, keys[order], targets[order], *state_arrays)

    def matching_statistics(
        self, word_hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest indexed substring ending at each word.

        Matching is vectorized across passages. A passage with no transition for its next word
        follows a suffix link.
        """
        symbols = np.searchsorted(self.vocabulary[:-1], word_hashes)
        in_vocabulary = self.vocabulary[symbols] == word_hashes
        lengths, states = np.zeros((2, len(word_hashes)), np.int64)
        offsets = counts_to_offsets(counts)
        pos, end = offsets[:-1], offsets[1:]
        state, length = np.zeros((2, len(counts)), np.int64)
        while (active := pos < end).any():
            pos = pos[active]
            end = end[active]
            state = state[active]
            length = length[active]
            key = state * len(self.vocabulary) + symbols[pos]
            index = np.searchsorted(self.moves[:-1], key)
            found = in_vocabulary[pos] & (self.moves[index] == key)
            should_advance = found | (state == 0)
            state = np.where(
                found, self.targets[index], self.links[state].clip(0)
            ).astype(np.int64)
            length = np.where(found, length + 1, self.lengths[state])
            lengths[pos], states[pos] = length, state
            pos = pos + should_advance
        return lengths, states

    def first_passages(self, states: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return the first passage containing the last ``ngram_size`` words of each matched state."""
        follow_link = (self.links >= 0) & (self.lengths[self.links] >= ngram_size)
        ancestors = np.where(follow_link, self.links, np.arange(len(self.links)))
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return self.passages[ancestors[states]]

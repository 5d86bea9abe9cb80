"""A word-level suffix automaton over multiple documents (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain


@dataclass(frozen=True)
class SuffixAutomaton:
    """Matches any word-level substring of its passages and tracks the first document containing it.

    A state represents substrings with the same end positions. ``longest`` is their maximum length,
    ``link`` is the suffix link, and ``moves`` holds the transitions. For a total of ``n`` words and
    passages, there are at most ``2n`` states and ``3n`` transitions.
    """

    moves: list[dict[Hashable, int]]
    link: list[int]
    longest: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> SuffixAutomaton:
        """Build the automaton from ``(doc_id, words)`` pairs sorted by ascending ``doc_id``."""
        transitions = [{}]
        link = [-1]
        max_len = [0]
        first_doc = [0]

        def add_state(
            state_transitions: dict, suffix_link: int, length: int, doc_id: int
        ) -> int:
            transitions.append(state_transitions)
            link.append(suffix_link)
            max_len.append(length)
            first_doc.append(doc_id)
            return len(transitions) - 1

        last = 0
        for doc_id, words in passages:
            # The None sentinel matches no word, so matches cannot cross passage boundaries.
            for word in chain(words, [None]):
                state = last
                last = add_state({}, 0, max_len[last] + 1, doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state < 0:
                    continue
                link[last] = target = transitions[state][word]
                if max_len[target] > max_len[state] + 1:
                    clone_args = (
                        transitions[target].copy(),
                        link[target],
                        max_len[state] + 1,
                    )
                    link[last] = link[target] = clone = add_state(
                        *clone_args, first_doc[target]
                    )
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = link[state]
        return cls(transitions, link, max_len, first_doc)

    def matching_statistics(self, words: Iterable[Hashable], before: int) -> list[int]:
        """Return the longest match length ending at each word, over docs with id < ``before``."""
        transitions = self.moves
        link = self.link
        max_len = self.longest
        first_doc = self.first_doc
        state, length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc[target] < before:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = max_len[state]
            match_lengths.append(length)
        return match_lengths

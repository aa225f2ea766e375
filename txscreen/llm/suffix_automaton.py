"""A suffix automaton over words: every run of words in a set of passages, and how often it occurs."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Takes (words, times) for each passage; ``times`` says how often the passage occurs.

    Runs that end at the same places share a state, so there are at most two
    states for each word. Time and memory are proportional to the words."""

    def __init__(self, passages: Iterable[tuple[list[bytes], int]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.longest = [0]
        self.shorter = [-1]
        self.seen = seen = [0]
        for words, times in passages:
            state = 0
            for word in words:
                state = self._append(state, word)
                seen[state] += times
        by_length = sorted(range(1, len(self.steps)), key=self.longest.__getitem__)
        for state in reversed(by_length):
            seen[self.shorter[state]] += seen[state]
        # The longest suffix of a state's runs that occurs twice or more.
        self.repeated = [0] * len(self.steps)
        for state in by_length:
            self.repeated[state] = self.longest[state] if seen[state] > 1 else self.repeated[self.shorter[state]]

    def _add(self, longest: int, steps: dict[bytes, int], shorter: int) -> int:
        self.steps.append(steps)
        self.longest.append(longest)
        self.shorter.append(shorter)
        self.seen.append(0)
        return len(self.steps) - 1

    def _append(self, state: int, word: bytes) -> int:
        """The state of the run in ``state`` followed by ``word``."""
        if word in self.steps[state]:
            return self._exact(state, word)
        new = self._add(self.longest[state] + 1, {}, 0)
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._exact(state, word)
        return new

    def _exact(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to, divided if it also stands for longer runs."""
        target = self.steps[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._add(self.longest[state] + 1, dict(self.steps[target]), self.shorter[target])
        self.shorter[target] = part
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = part
            state = self.shorter[state]
        return part

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """For each word, the length of the longest run that ends there and occurs
        twice or more in the passages."""
        state = matched = 0
        lengths = []
        for word in words:
            while state and word not in self.steps[state]:
                state = self.shorter[state]
                matched = self.longest[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            lengths.append(min(matched, self.repeated[state]))
        return lengths

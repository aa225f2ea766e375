"""Probabilistic automata inferred from example strings.

The examples form a prefix tree with counts. States whose symbol frequencies
agree within a Hoeffding bound are merged, which turns the tree into a small
automaton that also accepts strings it has not seen (Carrasco and Oncina,
"Learning stochastic regular grammars by means of a state merging method",
1994). A string's likelihood is the product of the probabilities on its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

# States seen less often than this carry no evidence against a merge.
LEAST_COUNT = 8
SYMBOLS = 96  # printable ASCII and the end of the string


@dataclass
class State:
    seen: int = 0
    ended: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    to: dict[str, int] = field(default_factory=dict)


def _prefix_tree(examples: Iterable[str]) -> list[State]:
    states = [State()]
    for text in examples:
        at = 0
        for symbol in text:
            state = states[at]
            state.seen += 1
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            if symbol not in state.to:
                state.to[symbol] = len(states)
                states.append(State())
            at = state.to[symbol]
        states[at].seen += 1
        states[at].ended += 1
    return states


class Automaton:
    """alpha: the confidence level of the merge test; smaller values merge more."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.states = _prefix_tree(examples)
        self._slack = math.sqrt(0.5 * math.log(2 / alpha))
        kept = [0]
        waiting = list(self.states[0].to.items())
        edges = {target: (0, symbol) for symbol, target in waiting}
        waiting = [target for _, target in waiting]
        while waiting:
            new = waiting.pop(0)
            source, symbol = edges[new]
            match = next((k for k in kept if self._alike(k, new)), None)
            if match is None:
                kept.append(new)
                for s, target in self.states[new].to.items():
                    edges[target] = (new, s)
                    waiting.append(target)
            else:
                self.states[source].to[symbol] = match
                self._fold(match, new, set(kept), edges, waiting)
        names = {old: i for i, old in enumerate(kept)}
        self.states = [
            State(s.seen, s.ended, s.counts, {c: names[t] for c, t in s.to.items()}) for s in (self.states[k] for k in kept)
        ]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            x, y = (self.states[i] for i in pairs.pop())
            if min(x.seen, y.seen) < LEAST_COUNT:
                continue
            bound = self._slack * (1 / math.sqrt(x.seen) + 1 / math.sqrt(y.seen))
            if abs(x.ended / x.seen - y.ended / y.seen) > bound:
                return False
            for symbol in x.counts.keys() | y.counts.keys():
                if abs(x.counts.get(symbol, 0) / x.seen - y.counts.get(symbol, 0) / y.seen) > bound:
                    return False
                if symbol in x.to and symbol in y.to:
                    pairs.append((x.to[symbol], y.to[symbol]))
        return True

    def _fold(self, into: int, tree: int, kept: set[int], edges: dict, waiting: list[int]) -> None:
        """Adds the counts of a subtree to the states it is merged with."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.states[a], self.states[b]
            x.seen += y.seen
            x.ended += y.ended
            for symbol, n in y.counts.items():
                x.counts[symbol] = x.counts.get(symbol, 0) + n
            for symbol, target in y.to.items():
                if symbol in x.to:
                    pairs.append((x.to[symbol], target))
                else:
                    x.to[symbol] = target
                    if a in kept:
                        edges[target] = (a, symbol)
                        waiting.append(target)

    def likelihood(self, text: str) -> float:
        """Mean log-probability of the text's symbols and its end. A symbol
        never seen in a state gets a small probability and starts over."""
        total, at = 0.0, 0
        for symbol in text:
            state = self.states[at]
            total += math.log((state.counts.get(symbol, 0) + 0.1) / (state.seen + 0.1 * SYMBOLS))
            at = state.to.get(symbol, 0)
        state = self.states[at]
        total += math.log((state.ended + 0.1) / (state.seen + 0.1 * SYMBOLS))
        return total / (len(text) + 1)

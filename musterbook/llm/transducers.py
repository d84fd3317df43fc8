"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

# A transition: (next state, output symbol, weight).
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state id, then input symbol. State 0 is the start state."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start_state: Hashable,
        transition_fn: Callable[[Hashable, str], Arc],
    ) -> Self:
        """Build a transducer from a transition function. The set of reachable states must be finite."""
        alphabet = list(alphabet)
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = transition_fn(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return cls(arcs)

    def compose(self, other: Self) -> Self:
        """Return a transducer that applies `other` to the output of this one. Weights are multiplied."""

        def composed_transition(state: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return self.from_rule(self.arcs[0], (0, 0), composed_transition)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight

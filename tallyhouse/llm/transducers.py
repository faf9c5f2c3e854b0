"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """``arc(state, symbol)`` returns the next state, output symbol and weight; ``final(state)`` the final weight."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(*transducers: Transducer) -> Transducer:
    """Compose the transducers from left to right, so that each reads the output of the previous one."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def arc(state: tuple, symbol: int) -> tuple[tuple, int, float]:
            first_state, first_output, first_weight = first.arc(state[0], symbol)
            second_state, second_output, second_weight = second.arc(
                state[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight * second_weight,
            )

        def final(state: tuple) -> float:
            return first.final(state[0]) * second.final(state[1])

        return Transducer((first.start, second.start), arc, final)

    return reduce(compose_pair, transducers)


class CompiledTransducer:
    """Transition and weight tables for a transducer's reachable states, over the symbols ``0 .. symbols - 1``."""

    def __init__(self, transducer: Transducer, symbols: int):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        targets, weights = [], []
        for state in states:
            for symbol in range(symbols):
                target, _, weight = transducer.arc(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                targets.append(state_ids[target])
                weights.append(weight)
        self._targets, self._weights = (
            np.reshape(table, (-1, symbols)).T.copy() for table in (targets, weights)
        )
        self._finals = np.array([transducer.final(state) for state in states])

    def weigh_readings(
        self, symbols: Sequence[int], substitutions: Mapping[int, int]
    ) -> dict[int, float]:
        """For each position in ``substitutions``, return the path weight of ``symbols`` with only that one replaced.

        A single forward-backward pass covers all positions, so the time is linear however many there are.
        """
        states, forward_weights = [0], [1.0]
        for symbol in symbols:
            forward_weights.append(
                forward_weights[-1] * self._weights[symbol, states[-1]]
            )
            states.append(self._targets[symbol, states[-1]])
        weights, backward_weights = {}, self._finals
        for position in range(len(symbols) - 1, min(substitutions) - 1, -1):
            if position in substitutions:
                arc = substitutions[position], states[position]
                weights[position] = (
                    forward_weights[position]
                    * self._weights[arc]
                    * backward_weights[self._targets[arc]]
                )
            backward_weights = (
                self._weights[symbols[position]]
                * backward_weights[self._targets[symbols[position]]]
            )
        return weights

"""Small weighted finite-state transducers over token symbols.

A machine reads one symbol after the other, moves between states, writes a
symbol and adds a weight.  ``compose`` feeds what one machine writes to the
next, giving a single machine that reads the input once.
"""

from __future__ import annotations

from dataclasses import dataclass

#: What a machine does in a state on a symbol: next state, symbol written, weight.
Move = tuple[int, str, float]


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol]``; a symbol without a move passes through unchanged
    and leads to ``idle[state]`` (the same state, where that is missing)."""

    moves: dict[tuple[int, str], Move]
    idle: dict[int, int]

    def step(self, state: int, symbol: str) -> Move:
        return self.moves.get((state, symbol)) or (self.idle.get(state, state), symbol, 0.0)


def compose(machines: list[Transducer], symbols: str) -> Transducer:
    """One machine that does what ``machines`` do one after the other."""
    first = (0,) * len(machines)
    known, moves, waiting = {first: 0}, {}, [first]
    while waiting:
        states = waiting.pop()
        for symbol in symbols:
            after, written, weight = [], symbol, 0.0
            for machine, state in zip(machines, states, strict=True):
                state, written, more = machine.step(state, written)
                after.append(state)
                weight += more
            key = tuple(after)
            if key not in known:
                known[key] = len(known)
                waiting.append(key)
            moves[known[states], symbol] = (known[key], written, weight)
    return Transducer(moves, {})


def near(opener: str, written: dict[str, str], reach: int, end: str) -> Transducer:
    """Rewrite the symbols in ``written`` within ``reach`` tokens after ``opener``.

    The symbol ``end`` closes the clause and with it the reach.
    """
    moves = {(s, opener): (reach, opener, 0.0) for s in range(reach + 1)}
    moves |= {(s, old): (s - 1, new, 0.0) for s in range(1, reach + 1) for old, new in written.items()}
    moves |= {(s, end): (0, end, 0.0) for s in range(reach + 1)}
    return Transducer(moves, {s: s - 1 for s in range(1, reach + 1)})


def weigh(weights: dict[str, float]) -> Transducer:
    """Add a weight for every symbol read."""
    return Transducer({(0, s): (0, s, w) for s, w in weights.items()}, {})

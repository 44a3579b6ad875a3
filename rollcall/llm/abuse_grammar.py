"""A weighted finite-state grammar of insults and threats, composed from five small transducers.

The input is the role of each word in a clause, followed by `Role.END`. The reported speech,
negation and target transducers tag the words in their scope. The insult and threat transducers use
those tags to score their matches. Weights are summed along the path. A target's scope is its whole
clause, so `prepend_target` inserts it before the first word.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Role(IntEnum):
    OTHER = 0
    END = 1
    NEGATOR = 2
    REPORTER = 3
    TARGET = 4
    VIOLENCE = 5
    INSULT = 6


# English lexicon by role. Contrastive conjunctions start a new clause; "t" is tokenized "n't".
ENGLISH = {
    Role.END: "but however although".split(),
    Role.NEGATOR: "not never neither nor nobody hardly cannot t".split(),
    Role.REPORTER: "said says wrote writes called calls claimed alleged reported quoted".split(),
    Role.TARGET: "you your yours yourself he him she her they them".split(),
    Role.VIOLENCE: "kill murder hurt stab shoot strangle punch slap torture".split(),
    Role.INSULT: """
        idiot idiots moron morons imbecile fool stupid dumb loser losers pathetic worthless
        disgusting scum jerk bastard
    """.split(),
}
# Negation scope and maximum distance from a violent verb to its target, in words.
_SCOPE_LENGTH = 3
_INSULT_WEIGHT, _THREAT_WEIGHT = 1.0, 3.0
_AIMED_FACTOR, _REPORTED_FACTOR = 2.0, 0.05


class Symbol(NamedTuple):
    role: Role
    reported: bool = False
    negated: bool = False
    aimed: bool = False


class Transducer(NamedTuple):
    """A weighted transducer. ``step`` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding ``first`` into ``second`` and pairing their states."""

    def step(states: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
        first_state, intermediate, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weight + second_weight

    return Transducer((first.start, second.start), step)


def _mark_reported_speech(
    reporting: bool, symbol: Symbol
) -> tuple[bool, Symbol, float]:
    next_reporting = symbol.role != Role.END and (
        reporting or symbol.role == Role.REPORTER
    )
    return next_reporting, symbol._replace(reported=reporting), 0.0


def _mark_negation(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    remaining_scope = {Role.NEGATOR: _SCOPE_LENGTH, Role.END: 0}.get(
        symbol.role, max(reach - 1, 0)
    )
    return remaining_scope, symbol._replace(negated=reach > 0), 0.0


def _mark_target(named: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    named = named or symbol.role == Role.TARGET
    return named and symbol.role != Role.END, symbol._replace(aimed=named), 0.0


def _score_insult(quoted: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Score each of the author's own insults, and reported insults only once per clause."""
    if symbol.role != Role.INSULT or symbol.negated:
        return quoted and symbol.role != Role.END, symbol, 0.0
    weight = _INSULT_WEIGHT * (_AIMED_FACTOR if symbol.aimed else 1)
    if symbol.reported:
        return True, symbol, 0.0 if quoted else _REPORTED_FACTOR * weight
    return quoted, symbol, weight


def _score_threat(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Score a violent verb only if a target follows it, so "kill a process" is not a threat."""
    if symbol.role == Role.VIOLENCE and not symbol.negated:
        return _SCOPE_LENGTH, symbol, 0.0
    if symbol.role == Role.TARGET and reach:
        return 0, symbol, _THREAT_WEIGHT * (_REPORTED_FACTOR if symbol.reported else 1)
    return (0 if symbol.role == Role.END else max(reach - 1, 0)), symbol, 0.0


CASCADE = (
    Transducer(False, _mark_reported_speech),
    Transducer(0, _mark_negation),
    Transducer(False, _mark_target),
    Transducer(False, _score_insult),
    Transducer(0, _score_threat),
)


def compile_cascade(
    cascade: Iterable[Transducer] = CASCADE,
) -> list[list[tuple[int, float]]]:
    """Compile transitions for reachable states: ``table[state][role] = (next_state, weight)``."""
    transducer = reduce(compose, cascade)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    transitions = []
    for state in states:
        arcs = [transducer.step(state, Symbol(role)) for role in Role]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        transitions.append(
            [(state_ids[next_state], weight) for next_state, _, weight in arcs]
        )
    return transitions


def prepend_target(clause: Sequence[int]) -> Sequence[int]:
    """Prepend `Role.TARGET` if the clause contains one, keeping any leading `Role.END` first.

    A finite-state machine could not otherwise count the insults that precede their target.
    """
    if Role.TARGET not in clause:
        return clause
    start = int(clause[0] == Role.END)
    return [*clause[:start], Role.TARGET, *clause[start:]]


def clause_weight(
    transitions: list[list[tuple[int, float]]], roles: Iterable[int]
) -> float:
    state, total = 0, 0.0
    for role in (*roles, Role.END):
        state, weight = transitions[state][role]
        total += weight
    return total

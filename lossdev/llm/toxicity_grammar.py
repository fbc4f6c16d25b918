"""A weighted finite-state grammar for scoring the toxicity of a clause.

The input is a sequence of word classes. The insult and threat transducers can each tag one word as the match; the
target, negation and reported-speech transducers weight that match by its context. The composed transducer has one
path per match in the clause, and the clause's score is the sum of the path weights.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, OTHER = CLASSES = range(8)
INSULT_MATCH, THREAT_MATCH = MATCHES = (8, 9)

# English lexicon by word class. Additional insults, in any language, are learned from data.
WORD_CLASSES = {
    INSULT: "asshole bastard bitch clown coward cretin disgusting dumb fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash vermin worthless",
    HARM: "beat burn destroy hang hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll must shall should wanna want we'll will",
    TARGET: "he he's her him she she's them they they're u you you're your yourself",
    NEGATION: "ain't aren't can't didn't doesn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    REPORT: "according accused alleged called claimed claims quoted reported said says shouted told tweeted wrote",
    QUOTE: '" “ ” „ « »',
}

# Context window: the maximum distance, in words, at which a word affects a match.
SCOPE_WORDS = 4
NO_INTENT_THREAT_WEIGHT = 0.3
TARGETED_WEIGHTS = {INSULT_MATCH: 2.0, THREAT_MATCH: 4.0}
UNTARGETED_WEIGHTS = {INSULT_MATCH: 1.0, THREAT_MATCH: 0.02}
NEGATION_WEIGHT = 0.03
REPORTED_SPEECH_WEIGHT = 0.1

Arcs = Iterator[tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """A weighted FST. ``arcs(state, symbol)`` yields (next state, output, weight); ``final`` gives final weights."""

    start: Hashable
    arcs: Callable[[Hashable, int], Arcs]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def arcs(state: tuple, symbol: int) -> Arcs:
        for left, intermediate, left_weight in first.arcs(state[0], symbol):
            for right, output, right_weight in second.arcs(state[1], intermediate):
                yield (left, right), output, left_weight * right_weight

    return Transducer(
        (first.start, second.start),
        arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def _countdown(remaining: int, reset: bool) -> int:
    return SCOPE_WORDS if reset else max(remaining - 1, 0)


def _insult_arcs(matched: bool, symbol: int) -> Arcs:
    """Tag at most one insult per path."""
    yield matched, symbol, 1.0
    if symbol == INSULT and not matched:
        yield True, INSULT_MATCH, 1.0


def _threat_arcs(intent_scope: int | None, symbol: int) -> Arcs:
    """Tag one harm verb unless an insult is tagged, with a higher weight after an intent word.

    ``intent_scope`` is None once the path has a match.
    """
    if intent_scope is None:
        if symbol != INSULT_MATCH:
            yield None, symbol, 1.0
        return
    yield (
        None if symbol == INSULT_MATCH else _countdown(intent_scope, symbol == INTENT)
    ), symbol, 1.0
    if symbol == HARM:
        yield None, THREAT_MATCH, 1.0 if intent_scope else NO_INTENT_THREAT_WEIGHT


def _target_arcs(state: tuple[int, int | None], symbol: int) -> Arcs:
    """Weight a match by whether a target word is nearby: before or after an insult, or after a threat."""
    scope, pending_match = state
    if symbol == INSULT_MATCH and scope:
        yield (0, None), symbol, TARGETED_WEIGHTS[symbol]
    elif symbol in MATCHES:
        yield (SCOPE_WORDS // 2, symbol), symbol, 1.0
    elif pending_match and (symbol == TARGET or scope == 1):
        yield (0, None), symbol, (
            TARGETED_WEIGHTS if symbol == TARGET else UNTARGETED_WEIGHTS
        )[pending_match]
    else:
        yield (_countdown(scope, symbol == TARGET), pending_match), symbol, 1.0


def _negation_arcs(scope: int, symbol: int) -> Arcs:
    """Down-weight matches within ``SCOPE_WORDS`` after a negation. A second negation in that scope cancels it."""
    next_scope = (
        (0 if scope else SCOPE_WORDS)
        if symbol == NEGATION
        else _countdown(scope, False)
    )
    yield next_scope, symbol, NEGATION_WEIGHT if scope and symbol in MATCHES else 1.0


def _reported_speech_arcs(state: tuple[bool, bool], symbol: int) -> Arcs:
    """Down-weight matches in reported speech: anything after a reporting verb or inside quotation marks."""
    reported, quoted = state
    weight = (
        REPORTED_SPEECH_WEIGHT if symbol in MATCHES and (reported or quoted) else 1.0
    )
    yield (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer(0, _threat_arcs, lambda intent_scope: float(intent_scope is None)),
    Transducer(
        (0, None), _target_arcs, lambda state: UNTARGETED_WEIGHTS.get(state[1], 1.0)
    ),
    Transducer(0, _negation_arcs),
    Transducer((False, False), _reported_speech_arcs),
)


class Grammar:
    """The composed transducer cascade, compiled into a transition table of its reachable states."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE):
        transducer = reduce(compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self.arcs: list[list[list[tuple[int, float]]]] = []
        for state in states:
            self.arcs.append([[] for _ in CLASSES])
            for symbol in CLASSES:
                for next_state, _, weight in transducer.arcs(state, symbol):
                    if state_ids.setdefault(next_state, len(states)) == len(states):
                        states.append(next_state)
                    self.arcs[-1][symbol].append((state_ids[next_state], weight))
        self.finals = [transducer.final(state) for state in states]

    def weigh(self, clause: Iterable[int]) -> float:
        """Return the total weight of all matches in a sequence of word classes, using the forward algorithm."""
        forward_weights = {0: 1.0}
        for symbol in clause:
            next_weights = defaultdict(float)
            for state, weight in forward_weights.items():
                for next_state, arc_weight in self.arcs[state][symbol]:
                    next_weights[next_state] += weight * arc_weight
            forward_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in forward_weights.items()
        )

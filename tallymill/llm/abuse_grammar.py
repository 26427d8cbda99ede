"""A weighted finite-state grammar for scoring abusive clauses.

Words are first mapped to a small symbol alphabet. Five transducers each rewrite and weight a subset of the
symbols, and are composed into one transition table that scores a clause in a single pass. The weight
on a word's arc applies to that word; the weight on a clause's final arc applies to the whole clause.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce
from itertools import accumulate

import numpy as np


class Symbol(IntEnum):
    """Token classes in the grammar. The last three are intermediate symbols emitted only by transducers."""

    WORD = 0
    STOP = auto()
    PAUSE = auto()
    QUOTE = auto()
    REPORT = auto()
    NEGATION = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    TARGET = auto()
    INSULT = auto()
    HARM = auto()
    ABUSE = auto()
    THREAT = auto()
    EXCUSED = auto()


# Punctuation, and common English, German, French and Spanish words for each symbol.
WORD_LISTS = {
    Symbol.STOP: ". ! ? ; 。 ！ ？",
    Symbol.PAUSE: ", : but aber sondern mais pero sino",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.REPORT: """said says called wrote claimed shouted yelled quoted reported
        sagte nannte schrieb behauptete dit disait écrit traité dijo dice llamó escribió""",
    Symbol.NEGATION: """not no never hardly isn't aren't wasn't weren't ain't don't doesn't didn't won't wouldn't
        nicht kein keine keinen nie niemals ne pas jamais aucun nunca jamás ningún""",
    Symbol.INTENSIFIER: """such total complete absolute utter totally utterly bloody
        völlig totaler verdammter sale gros complètement maldito totalmente""",
    Symbol.INTENT: "will i'll we'll gonna going should deserve deserves werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself him her them dich dir euch bist tu toi vous usted eres",
    Symbol.INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile ordure salaud
        escoria estúpida estúpido gilipollas idiota imbécil""",
    Symbol.HARM: """kill murder hurt stab shoot strangle
        töten umbringen erschießen tuer frapper égorger matar matarte golpear apuñalar""",
}

# Number of following words in the scope of a negation or intent marker.
SCOPE_WORDS = 3

REPORTED_WEIGHT = 0.2
NEGATED_WEIGHT = 0.1
INTENSIFIED_WEIGHT = 1.5
HARM_WITHOUT_INTENT_WEIGHT = 0.1
TARGETED_WEIGHT = 2.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``arc`` maps a state and input symbol to the next state, output symbol and weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``second`` and multiplies their weights."""

        def arc(state: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
            first_state, intermediate_symbol, first_weight = self.arc(state[0], symbol)
            second_state, output_symbol, second_weight = second.arc(
                state[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer((self.start, second.start), arc)

    def compile(self) -> "Grammar":
        """Enumerate the reachable states and build their transition and weight tables."""
        states, successors, weights = [self.start], [], []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in Symbol]
            states += [
                dest
                for dest in dict.fromkeys(next_state for next_state, _, _ in arcs)
                if dest not in states
            ]
            successors.append([states.index(next_state) for next_state, _, _ in arcs])
            weights.append([weight for _, _, weight in arcs])
        return Grammar(successors, np.array(weights, float))


@dataclass(frozen=True)
class Grammar:
    """A compiled transducer, indexed by state and symbol. It starts in state 0 and resets after every ``STOP``."""

    successors: list[list[int]]
    weights: np.ndarray

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's weight in its clause. ``symbols`` must be complete clauses, each ending in ``STOP``."""
        transitions = self.successors
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        weights = self.weights[np.fromiter(states, np.intp, len(symbols)), symbols]
        stop_indices = np.flatnonzero(symbols == Symbol.STOP)
        return weights * np.repeat(
            weights[stop_indices], np.diff(stop_indices, prepend=-1)
        )


def _reported_speech_transition(
    state: str, symbol: Symbol
) -> tuple[str, Symbol, float]:
    """Down-weight insults and ignore harm verbs inside quotation marks or after a reporting verb."""
    if symbol == Symbol.STOP or (symbol == Symbol.QUOTE and state == "quoted"):
        return "own", symbol, 1
    if symbol == Symbol.QUOTE:
        return "quoted", symbol, 1
    if symbol == Symbol.REPORT and state == "own":
        return "reported", symbol, 1
    if symbol in (Symbol.INSULT, Symbol.HARM) and state != "own":
        return state, Symbol.EXCUSED, REPORTED_WEIGHT if symbol == Symbol.INSULT else 0
    return state, symbol, 1


def _negation_transition(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Down-weight insults and ignore harm verbs in a negation's scope. ``PAUSE`` or ``STOP`` ends the scope early."""
    if symbol in (Symbol.STOP, Symbol.PAUSE):
        return 0, symbol, 1
    if symbol == Symbol.NEGATION:
        return SCOPE_WORDS, symbol, 1
    if symbol in (Symbol.INSULT, Symbol.HARM) and reach:
        return reach, Symbol.EXCUSED, NEGATED_WEIGHT if symbol == Symbol.INSULT else 0
    return max(reach - 1, 0), symbol, 1


def _insult_transition(heated: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Up-weight an insult that directly follows an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, INTENSIFIED_WEIGHT if heated else 1
    return symbol == Symbol.INTENSIFIER, symbol, 1


def _threat_transition(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Down-weight a harm verb unless it is in the scope of an intent marker."""
    if symbol == Symbol.HARM:
        return reach, Symbol.THREAT, 1 if reach else HARM_WITHOUT_INTENT_WEIGHT
    return (
        {Symbol.INTENT: SCOPE_WORDS, Symbol.STOP: 0}.get(symbol, max(reach - 1, 0)),
        symbol,
        1,
    )


def _target_transition(
    seen: frozenset, symbol: Symbol
) -> tuple[frozenset, Symbol, float]:
    """Up-weight abusive clauses that target a person. Clauses with only untargeted threats get zero weight."""
    if symbol != Symbol.STOP:
        return (
            seen | ({symbol} & {Symbol.TARGET, Symbol.ABUSE, Symbol.THREAT}),
            symbol,
            1,
        )
    if Symbol.TARGET in seen and len(seen) > 1:
        return frozenset(), symbol, TARGETED_WEIGHT
    return frozenset(), symbol, 0 if seen == {Symbol.THREAT} else 1


CASCADE = (
    Transducer("own", _reported_speech_transition),
    Transducer(0, _negation_transition),
    Transducer(False, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer(frozenset(), _target_transition),
)


def build_grammar() -> Grammar:
    """Compose the transducers in ``CASCADE`` and compile the result."""
    return reduce(Transducer.compose, CASCADE).compile()

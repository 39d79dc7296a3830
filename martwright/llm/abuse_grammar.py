"""A grammar for detecting abusive clauses, built as a cascade of weighted finite-state transducers over word classes.

The threat and insult transducers emit ``MATCH`` for recognised patterns. The target, negation and reported-speech
transducers weight each match by its context. Weights multiply along a path. They are stored by name and resolved at
scoring time, so their values can be learnt without recomposing the grammar.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    QUOTE = auto()
    INSULT = auto()
    VIOLENCE = auto()
    FINAL_VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    WRITER = auto()
    MATCH = auto()


# Seed lexicon for each word class, requiring no labelled data: English, then French, German and Spanish.
SEED_WORDS = {
    Symbol.CLAUSE_END: ". ! ? ; but however mais aber sondern pero",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.INSULT: (
        "idiot idiots moron morons imbecile stupid loser losers jerk scum bastard pathetic worthless "
        "crétin abruti connard imbécile dummkopf trottel arschloch idiota estúpido imbécil gilipollas"
    ),
    Symbol.VIOLENCE: "kill hurt stab shoot strangle punch murder",
    Symbol.FINAL_VIOLENCE: "tuer frapper étrangler töten umbringen erschießen matar golpear apuñalar",
    Symbol.INTENT: "will i'll we'll gonna going shall vais werde voy",
    Symbol.TARGET: "you you're your yourself yourselves te toi vous t'es dich dir euch bist eres tú usted",
    Symbol.NEGATION: (
        "not never no nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
        "pas jamais nicht kein keine nie nunca"
    ),
    Symbol.REPORT: "said says wrote called claimed shouted quoted told dit écrit sagte schrieb nannte dijo escribió",
    Symbol.WRITER: "i we i've we've j'ai ich",
}

# Every matching path consumes one of these symbols.
TRIGGERS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.FINAL_VIOLENCE)

# Initial value of each named weight, before training on labelled data.
DEFAULT_WEIGHTS = {
    "insult": 1.0,
    "threat": 1.0,
    "intended": 4.0,
    "aimed": 3.0,
    "negated": 0.1,
    "reported": 0.2,
}

# Number of subsequent tokens that each cue applies to.
_CUE_WINDOW_SIZES = {
    Symbol.INTENT: 4,
    Symbol.VIOLENCE: 2,
    Symbol.TARGET: 5,
    Symbol.NEGATION: 4,
}
_BOUNDARY_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)

Path = tuple[str, ...]
Arc = tuple[Hashable, Symbol, Path]


class Transducer(NamedTuple):
    """A deterministic transducer. ``arc`` maps (state, input symbol) to (next state, output symbol, weights)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


class Grammar(NamedTuple):
    """A transition table. ``arcs[state][symbol]`` holds the next state and, for a match, its index in ``paths``."""

    arcs: list[dict[int, tuple[int, int | None]]]
    paths: list[Path]


def abuse_grammar() -> Grammar:
    cascade = [
        Transducer((0, 0, ()), _threat_arc),
        Transducer((0, 0), _verb_final_threat_arc),
        Transducer(0, _make_cue_window_arc(Symbol.TARGET, Symbol.INSULT, "aimed")),
        Transducer(None, _insult_arc),
        Transducer(0, _make_cue_window_arc(Symbol.NEGATION, Symbol.MATCH, "negated")),
        Transducer((False, False, False), _reported_speech_arc),
    ]
    return compile_transducer(reduce(compose, cascade))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second``. Each state is a pair of their states."""

    def arc(state: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
        first_state, first_output, first_weights = first.arc(state[0], symbol)
        second_state, output, second_weights = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weights + second_weights

    return Transducer((first.start, second.start), arc)


def compile_transducer(transducer: Transducer) -> Grammar:
    """Build a transition table over the reachable states, numbering the start state 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    path_ids = {}
    arcs = []
    for state in states:
        arcs.append({})
        for symbol in list(Symbol)[:-1]:
            next_state, output, path = transducer.arc(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            path_id = (
                path_ids.setdefault(path, len(path_ids))
                if output == Symbol.MATCH
                else None
            )
            arcs[-1][symbol.value] = state_ids[next_state], path_id
    return Grammar(arcs, list(path_ids))


def _insult_arc(state: None, symbol: Symbol) -> Arc:
    return (
        (state, Symbol.MATCH, ("insult",))
        if symbol == Symbol.INSULT
        else (state, symbol, ())
    )


def _threat_arc(state: tuple[int, int, Path], symbol: Symbol) -> Arc:
    """Match a violent verb followed by its target, as in "I will hurt you". A preceding intent cue adds weight."""
    intent_window, violence_window, weights = state
    if symbol == Symbol.TARGET and violence_window:
        return (0, 0, ()), Symbol.MATCH, weights
    if symbol == Symbol.VIOLENCE:
        weights = ("threat", "intended") if intent_window else ("threat",)
    violence_window = _remaining_window(violence_window, Symbol.VIOLENCE, symbol)
    return (
        (
            _remaining_window(intent_window, Symbol.INTENT, symbol),
            violence_window,
            weights if violence_window else (),
        ),
        symbol,
        (),
    )


def _verb_final_threat_arc(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Match a target followed by a violent verb, as in French, German and Spanish: "ich werde dich töten"."""
    intent_window, target_window = state
    if symbol == Symbol.FINAL_VIOLENCE and target_window:
        return (
            (0, 0),
            Symbol.MATCH,
            ("threat", "intended") if intent_window else ("threat",),
        )
    return (
        (
            _remaining_window(intent_window, Symbol.INTENT, symbol),
            _remaining_window(target_window, Symbol.TARGET, symbol),
        ),
        symbol,
        (),
    )


def _make_cue_window_arc(
    cue: Symbol, weighted_symbol: Symbol, weight_name: str
) -> Callable[[int, Symbol], Arc]:
    """Build an arc that weights a symbol within a cue's window and clause, e.g. "you utter idiot" or "not an idiot"."""

    def arc(remaining: int, symbol: Symbol) -> Arc:
        return (
            _remaining_window(remaining, cue, symbol),
            symbol,
            (weight_name,) if remaining and symbol == weighted_symbol else (),
        )

    return arc


def _reported_speech_arc(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Weight matches that follow a reporting verb in the same clause or appear inside quotation marks on one line.

    First-person statements such as "I said" do not count as reported speech.
    """
    is_reported, in_quotes, after_first_person = state
    is_reported = (symbol == Symbol.REPORT and not after_first_person) or (
        is_reported and symbol not in _BOUNDARY_SYMBOLS
    )
    in_quotes = symbol != Symbol.LINE_END and in_quotes != (symbol == Symbol.QUOTE)
    weights = (
        ("reported",) if symbol == Symbol.MATCH and (is_reported or in_quotes) else ()
    )
    return (is_reported, in_quotes, symbol == Symbol.WRITER), symbol, weights


def _remaining_window(remaining: int, cue: Symbol, symbol: Symbol) -> int:
    if symbol == cue:
        return _CUE_WINDOW_SIZES[cue]
    return 0 if symbol in _BOUNDARY_SYMBOLS else max(remaining - 1, 0)

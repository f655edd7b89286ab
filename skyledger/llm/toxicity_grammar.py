"""A weighted finite-state grammar for matching abusive clauses.

A lexicon maps words to symbols. Five small transducers, composed into one, then rewrite and weight a clause's symbols:
the same word has double weight in "you are an idiot" and near-zero weight in "he said you are not an idiot".
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple

import ahocorasick


class Symbol(IntEnum):
    OTHER = auto()
    FILLER = auto()
    BOOSTER = auto()
    PERSON = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    INTENT = auto()
    HARM = auto()
    ABUSE = auto()
    INSULT = auto()
    THREAT = auto()


# Closed word classes in English, German, French and Spanish.
WORDS_BY_SYMBOL = {
    Symbol.FILLER: "a all am an are be being is just look of so the think to was were "
    "bin bist ein eine ist seid sind  es est êtes suis un une  eres son soy una",
    Symbol.BOOSTER: "absolute complete completely really such total totally utter very  echt sehr völlig  "
    "tellement très vraiment  muy tan",
    Symbol.PERSON: "he he's her him she she's them they they're u you you're your yourself  dich dir du euch ihr  "
    "te toi tu vous  tú usted",
    Symbol.NEGATION: "ain't aren't don't isn't never no nobody not wasn't weren't won't wouldn't  "
    "kein keine nicht nie  jamais pas  nunca",
    Symbol.REPORT: "alleged called claimed quoted reported said says shouted told wrote yelled  nannte sagte schrieb  "
    "disait dit traité  dijo llamó",
    Symbol.INTENT: "go going gonna i'll shall should want we'll will  werde werden  allons vais  vamos voy",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle  töten umbringen  "
    "frapper tuer  golpear matar",
    Symbol.QUOTE: '" “ ” „ « »',
}
# Seed terms available without training. A trailing asterisk matches any suffix.
COMMON_ABUSIVE_TERMS = (
    "asshole* bastard* bitch* clown clowns coward* creep cretin* disgusting dumb dumbass* fool fools freak garbage "
    "idiot* imbecile* jerk jerks loser* moron* pathetic scum* stupid* trash ugly useless vile worthless"
).split()
THREAT_TERM = "<threat>"

WORD_PATTERN = r"[^\W\d_]+(?:'[^\W\d_]+)?"
SYMBOL_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_SYMBOL.items() for word in words.split()
}
_TOKEN = re.compile(f'{WORD_PATTERN}|[,:"“”„«»]')
_CLAUSE_END = re.compile(r"[.!?;\n]")
_MATCH_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)
_SKIPPED_SYMBOLS = (Symbol.FILLER, Symbol.BOOSTER, Symbol.NEGATION)

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A weighted transducer starting in state 0. ``arcs[state][symbol]`` is (next state, output symbol, weight)."""

    arcs: list[dict[Symbol, Arc]]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> "Transducer":
        """Build a transducer by evaluating a transition function on every state reachable from ``start``."""
        states, arcs = [start], []
        for state in states:
            arcs.append({})
            for symbol in Symbol:
                next_state, output, weight = transition(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                arcs[-1][symbol] = (states.index(next_state), output, weight)
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, feeding it this transducer's output and multiplying the weights."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of((0, 0), transition)


def _insult_transition(boosted: bool, symbol: Symbol) -> Arc:
    if symbol is Symbol.ABUSE:
        return False, Symbol.INSULT, 1.25 if boosted else 1.0
    return (
        symbol is Symbol.BOOSTER or (boosted and symbol is Symbol.FILLER),
        symbol,
        1.0,
    )


def _threat_transition(seen: frozenset, symbol: Symbol) -> Arc:
    """An intent, then harm and a person in either order: "will hurt you", "werde dich umbringen"."""
    if symbol is Symbol.INTENT or (seen and symbol in (Symbol.HARM, Symbol.PERSON)):
        seen |= {symbol}
        return (
            (frozenset(), Symbol.THREAT, 1.0) if len(seen) == 3 else (seen, symbol, 1.0)
        )
    return seen if symbol in _SKIPPED_SYMBOLS else frozenset(), symbol, 1.0


def _target_transition(aimed: bool, symbol: Symbol) -> Arc:
    if symbol is Symbol.INSULT:
        return aimed, symbol, 2.0 if aimed else 1.0
    return (
        symbol in (Symbol.PERSON, Symbol.THREAT)
        or (aimed and symbol in _SKIPPED_SYMBOLS),
        symbol,
        1.0,
    )


def _negation_transition(negated: bool, symbol: Symbol) -> Arc:
    """Down-weight the first match after a negation, unless a comma or a word outside the grammar comes first."""
    if symbol in _MATCH_SYMBOLS:
        return False, symbol, 0.1 if negated else 1.0
    return (
        symbol is Symbol.NEGATION or (negated and symbol is not Symbol.OTHER),
        symbol,
        1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    reported = state[0] or symbol is Symbol.REPORT
    quoted = state[1] != (symbol is Symbol.QUOTE)
    return (
        (reported, quoted),
        symbol,
        0.25 if symbol in _MATCH_SYMBOLS and (reported or quoted) else 1.0,
    )


CASCADE = (
    Transducer.of(False, _insult_transition),
    Transducer.of(frozenset(), _threat_transition),
    Transducer.of(False, _target_transition),
    Transducer.of(False, _negation_transition),
    Transducer.of((False, False), _reported_speech_transition),
)
GRAMMAR = reduce(Transducer.then, CASCADE)


class Clause(NamedTuple):
    """A lowercased clause and its matches as (term, context weight) pairs."""

    text: str
    matches: list[tuple[str, float]]


class Matcher:
    """Runs the grammar with a given set of abusive terms."""

    def __init__(self, terms: Iterable[str]):
        self._terms = set(terms)
        self._stem_lengths = sorted(
            {len(term) - 1 for term in self._terms if term.endswith("*")}
        )
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [*self._terms, *WORDS_BY_SYMBOL[Symbol.HARM].split()]:
            self._triggers.add_word(term.rstrip("*"))
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield matching clauses. Those with no word starting with an abuse or harm term cannot match and are skipped."""
        text = text.lower().replace("’", "'")
        hits = [
            end
            for end, length in self._triggers.iter(text)
            if end < length or not text[end - length].isalpha()
        ]
        if hits:
            bounds = [
                0,
                *(delimiter.end() for delimiter in _CLAUSE_END.finditer(text)),
                len(text),
            ]
            for idx in sorted({bisect_right(bounds, hit) for hit in hits}):
                clause = text[bounds[idx - 1] : bounds[idx]]
                if matches := list(self._matches(clause)):
                    yield Clause(clause.strip(), matches)

    def _matches(self, clause: str) -> Iterator[tuple[str, float]]:
        state = 0
        for word in _TOKEN.findall(clause):
            forms = [
                word,
                *(
                    word[:length] + "*"
                    for length in self._stem_lengths
                    if length <= len(word)
                ),
            ]
            terms = [form for form in forms if form in self._terms]
            symbol = SYMBOL_BY_WORD.get(word, Symbol.ABUSE if terms else Symbol.OTHER)
            state, output, weight = GRAMMAR.arcs[state][symbol]
            if output in _MATCH_SYMBOLS:
                yield from (
                    (term, weight)
                    for term in (terms if output is Symbol.INSULT else [THREAT_TERM])
                )

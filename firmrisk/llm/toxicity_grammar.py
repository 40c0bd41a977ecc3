"""A weighted finite-state grammar of abusive clauses.

A lexicon maps words to symbols. Five small transducers rewrite and weight those symbols in sequence,
and their composition is compiled into one transition table, so a clause is scored in a single pass.
Transducer weights are multiplied for each abuse match, and the matches in a clause are summed.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc

from firmrisk.operators.blocks import pickle_module_by_value

# Input symbols for words, followed by the transducer output symbols and the end-of-clause marker.
OTHER, INSULT, INTENSIFIER, INTENT, VIOLENCE, TARGET, NEGATION, SPEECH, QUOTE = (
    SYMBOLS
) = range(9)
THREAT, ABUSE, END = range(9, 12)
# A clause must contain one of these symbols to be abusive.
TRIGGERS = (INSULT, VIOLENCE)

# Seed words per symbol in English, German, French and Spanish. More insults are learned from labels.
SEED_WORDS = {
    INSULT: """
        asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid trash worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile ordure
        estúpido gilipollas idiota imbécil""",
    INTENSIFIER: "absolute complete damn fucking such total totally utter verdammter espèce maldito",
    INTENT: "going gonna i'll shall want we'll will werde werden allons vais vamos voy",
    VIOLENCE: """
        beat hurt kill murder punch shoot stab strangle
        schlagen töten umbringen frapper tuer golpear matar""",
    TARGET: "you you're your yourself yourselves bist dich dir euch te toi tu vous eres tú usted",
    NEGATION: """
        ain't aren't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie jamais pas nunca""",
    SPEECH: """
        called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb dit écrit dijo escribió""",
    QUOTE: '" “ ” „ « »',
}
# Number of following words within the scope of a cue.
CONTEXT_WINDOW = 4
STEM_LENGTHS = (7, 6, 5, 4)
TOKEN_CACHE_SIZE = 500_000
# Arrow has a fixed memory limit per regular expression, so a large lexicon is searched in batches.
TERMS_PER_SEARCH = 1_000
BYTES_PER_SEARCH = 2 * 2**20

# Matches a word, a clause terminator with an optional closing quotation mark, or a quotation mark.
_TOKEN = re.compile(r"""\w+(?:'\w+)?|[.!?;]["”»]?|[\n"“”„«»]""")
_CLAUSE_ENDS = ".!?;\n"

Arc = tuple[Hashable, int, float]

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``arc`` returns the next state, an output and a weight."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, second: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``second``."""

        def arc(states: tuple, symbol: int) -> Arc:
            first_state, first_output, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = second.arc(states[1], first_output)
            return (first_state, second_state), output, first_weight * second_weight

        def final(states: tuple) -> float:
            return self.final(states[0]) * second.final(states[1])

        return Transducer((self.start, second.start), arc, final)


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    """Rewrite an insult as abuse, with a higher weight directly after an intensifier."""
    if symbol == INSULT:
        return False, ABUSE, 1.5 if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[frozenset, int] | None, symbol: int) -> Arc:
    """Emit a threat for intent closely followed by violence and a target, or for a violent imperative."""
    if symbol == INTENT:
        return (frozenset({VIOLENCE, TARGET}), CONTEXT_WINDOW), symbol, 1.0
    if state is None and symbol == VIOLENCE:
        return (frozenset({TARGET}), 1), symbol, 1.0
    expected, tokens_left = state or (frozenset(), 0)
    if expected == {symbol}:
        return (frozenset(), 0), THREAT, 1.5
    if symbol in expected:
        return (expected - {symbol}, 2), symbol, 1.0
    return (
        (expected, tokens_left - 1) if tokens_left > 1 else (frozenset(), 0),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[int, int] | str, symbol: int) -> Arc:
    """Mark a clause as targeted if it has a threat, or abuse shortly before or after a target word."""
    if symbol == THREAT:
        return "aimed", ABUSE, 1.0
    if state == "aimed" or {state[0], symbol} == {ABUSE, TARGET}:
        return "aimed", symbol, 1.0
    if symbol in (ABUSE, TARGET):
        return (symbol, CONTEXT_WINDOW), symbol, 1.0
    return (state[0], state[1] - 1) if state[1] > 1 else (OTHER, 0), symbol, 1.0


def _negation_transition(tokens_left: int, symbol: int) -> Arc:
    """Heavily down-weight abuse that occurs shortly after a negation."""
    weight = 0.1 if tokens_left and symbol == ABUSE else 1.0
    return (
        CONTEXT_WINDOW if symbol == NEGATION else max(tokens_left - 1, 0),
        symbol,
        weight,
    )


def _reported_speech_transition(state: str, symbol: int) -> Arc:
    """Down-weight abuse inside quotation marks or after a reporting verb, as it is not the author's."""
    if symbol == QUOTE:
        return "own" if state == "quoted" else "quoted", symbol, 1.0
    if symbol == SPEECH and state == "own":
        return "reported", symbol, 1.0
    return state, symbol, 0.25 if state != "own" and symbol == ABUSE else 1.0


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(None, _threat_transition),
    Transducer(
        (OTHER, 0), _target_transition, lambda state: 3.0 if state == "aimed" else 1.0
    ),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
)


def tokenize(text: str) -> list[str]:
    """Split a text into lowercase words, clause terminators and quotation marks."""
    return _TOKEN.findall(_normalize_text(text))


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def get_lexicon_terms(word: str) -> list[str]:
    """Return the lexicon terms a word can match: the word itself, then its stems, longest first."""
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _build_term_pattern(terms: tuple[str, ...]) -> str:
    """Build a regex for words and stems. It may overmatch, as Arrow ends words at non-ASCII letters."""
    words = "|".join(re.escape(term) for term in terms if not term.endswith("*"))
    alternatives = [re.escape(term[:-1]) for term in terms if term.endswith("*")]
    if words:
        alternatives.append(rf"(?:{words})(?:\W|$)")
    return rf"(?:^|\W)(?:{'|'.join(alternatives)})"


class _Lexicon(dict):
    """A lazily populated cache of each token's symbol and weight. Words outside the lexicon map to None."""

    def __init__(self, insults: Mapping[str, float]):
        self.seeds = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self.insults = insults
        self.beginnings = {term[: STEM_LENGTHS[-1]] for term in insults}

    def __missing__(self, token: str) -> tuple[int, float] | None:
        if len(self) >= TOKEN_CACHE_SIZE:
            self.clear()
        entry = None
        if token[0] in _CLAUSE_ENDS or token in self.seeds:
            entry = self.seeds.get(token, END), 1.0
        elif token[: STEM_LENGTHS[-1]] in self.beginnings:
            matched = [
                term for term in get_lexicon_terms(token) if term in self.insults
            ]
            entry = (INSULT, self.insults[matched[0]]) if matched else None
        self[token] = entry
        return entry


class Grammar:
    """The cascade compiled to a transition table, using seed words and weighted insults (words or ``stem*``)."""

    def __init__(self, insults: Mapping[str, float]):
        self._lexicon = _Lexicon(insults)
        triggers = {
            *insults,
            *(word for symbol in TRIGGERS for word in SEED_WORDS[symbol].split()),
        }
        self._searches = list(
            map(_build_term_pattern, batched(sorted(triggers), TERMS_PER_SEARCH))
        )
        composed = reduce(Transducer.then, CASCADE)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs: list[list[tuple[int, float]]] = []
        # Breadth-first search: the list grows during iteration until every reachable state has a row.
        for state in states:
            arcs = [composed.arc(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self._arcs.append(
                [
                    (state_ids[dest], weight * (output == ABUSE))
                    for dest, output, weight in arcs
                ]
            )
        self._finals = [composed.final(state) for state in states]

    def blank_harmless(self, texts: pa.Array) -> Iterator[pa.Scalar]:
        """Yield each text, or an empty string if it has no insult or violent word and so cannot match.

        A vectorized regex prefilter is much cheaper than tokenizing every text.
        """
        batch_size = max(1, len(texts) * BYTES_PER_SEARCH // max(texts.nbytes, 1))
        for start in range(0, len(texts), batch_size):
            batch = texts.slice(start, batch_size)
            normalized = pa.array(
                [_normalize_text(text.as_py()) for text in batch], batch.type
            )
            match_masks = (
                pc.match_substring_regex(normalized, pattern)
                for pattern in self._searches
            )
            yield from pc.if_else(reduce(pc.or_, match_masks), batch, "")

    def matches(self, tokens: list[str]) -> Iterator[tuple[float, int, int]]:
        """Yield the weight, start token index and exclusive end index of each abusive clause."""
        entries = list(map(self._lexicon.__getitem__, tokens))
        if not any(symbol in TRIGGERS for symbol, _ in set(filter(None, entries))):
            return
        state, clause_weight, start = 0, 0.0, 0
        for index, entry in enumerate([*entries, (END, 1.0)]):
            symbol, token_weight = entry or (OTHER, 1.0)
            if symbol == END:
                if clause_weight:
                    yield clause_weight * self._finals[state], start, index
                state, clause_weight, start = 0, 0.0, index + 1
            else:
                state, arc_weight = self._arcs[state][symbol]
                clause_weight += token_weight * arc_weight

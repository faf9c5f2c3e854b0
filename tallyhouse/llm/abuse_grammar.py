"""A grammar for scoring abusive clauses, composed of five weighted finite-state transducers.

A clause is evaluated once per hostile word, with that word as its head. The insult and threat transducers rewrite
the head as an attack. The target transducer boosts attacks directed at someone, and the negation and
reported-speech transducers discount attacks that are negated or only quoted.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cached_property
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import Words
from tallyhouse.llm.transducers import CompiledTransducer, Transducer, compose

Symbol = IntEnum(
    "Symbol",
    "WORD STOP PAUSE INSULT VIOLENCE ATTACK COPULA INTENT TARGET NEGATION SPEAKER REPORT QUOTE",
    start=0,
)

# English, German, French and Spanish cue words by grammar symbol, as normalized by ``tokenize_clauses``.
CUES = {
    Symbol.COPULA: """is are was were hes shes such total complete absolute utter
        bist ist seid sind
        es est êtes sont espèce
        eres sois""",
    Symbol.INTENT: """will ill gonna going shall should must want wanna hope deserve deserves
        werde werden sollte sollten
        vais allons veux faut
        voy vamos quiero""",
    Symbol.TARGET: """you youre your yours yourself yourselves u ur he she they him her them
        du dich dir ihr euch
        tu te t toi vous
        tú usted ustedes vosotros""",
    Symbol.NEGATION: """not no never nor nobody hardly isnt arent wasnt werent aint dont doesnt didnt wont wouldnt
        nicht nie niemals kein keine keinen
        pas jamais aucun aucune
        nunca jamás ningún ninguna""",
    Symbol.PAUSE: """but
        aber sondern
        mais
        pero sino""",
    Symbol.SPEAKER: """i ive we weve
        ich wir
        je ai avons""",
    Symbol.REPORT: """said says told tells called calls wrote writes claimed claims quoted shouted alleged reportedly
        sagte sagten sagt nannte nennt schrieb behauptete angeblich
        dit disait disent écrit traité crié
        dijo dijeron dice llamó escribió gritó""",
}


@dataclass(frozen=True)
class Clause:
    """A clause containing hostile words: its text index, token span, and head weights keyed by vocabulary index."""

    owner: int
    start: int
    end: int
    heads: dict[int, float]

    @property
    def weight(self) -> float:
        """The maximum head weight, which is below 1 if the grammar discounts every head."""
        return max(self.heads.values())

    def spelled(self, words: Words) -> str:
        tokens = words.vocabulary.take(words.codes[self.start : self.end]).to_pylist()
        return " ".join(token for token in tokens if token != ",")


@dataclass(frozen=True)
class Grammar:
    """Clause scorer. Each weight is a multiplier on a head's score; ``scope`` is the cue window size in words."""

    predicated: float = 1.25
    without_intent: float = 0.25
    targeted: float = 1.5
    negated: float = 0.15
    reported: float = 0.2
    scope: int = 3
    cues: Mapping[Symbol, str] = field(default_factory=CUES.copy)

    def clauses(self, words: Words, head_symbols: np.ndarray) -> Iterator[Clause]:
        """Score each clause with a head. ``head_symbols`` has one symbol per vocabulary entry, WORD if non-hostile."""
        heads = head_symbols[words.codes]
        symbols = self._cue_symbols(words.vocabulary)[words.codes]
        breaks = (
            np.flatnonzero((symbols[:-1] == Symbol.STOP) | (np.diff(words.owners) > 0))
            + 1
        )
        bounds = np.concatenate([[0], breaks, [len(symbols)]])
        for clause_index in np.unique(
            np.searchsorted(breaks, np.flatnonzero(heads), side="right")
        ):
            start, end = bounds[clause_index : clause_index + 2]
            heads_by_offset = {
                offset: heads[start + offset]
                for offset in np.flatnonzero(heads[start:end]).tolist()
            }
            max_weights: dict[int, float] = {}
            for offset, weight in self._machine.weigh_readings(
                symbols[start:end].tolist(), heads_by_offset
            ).items():
                token_id = words.codes[start + offset]
                max_weights[token_id] = max(weight, max_weights.get(token_id, 0.0))
            yield Clause(words.owners[start], start, end, max_weights)

    @cached_property
    def _machine(self) -> CompiledTransducer:
        insult = self._after_cue(
            Symbol.COPULA, Symbol.INSULT, near=self.predicated, far=1.0
        )
        threat = self._after_cue(
            Symbol.INTENT, Symbol.VIOLENCE, near=1.0, far=self.without_intent
        )
        negation = self._after_cue(
            Symbol.NEGATION,
            Symbol.ATTACK,
            near=self.negated,
            far=1.0,
            ends_at_pause=True,
        )
        return CompiledTransducer(
            compose(insult, threat, self._target(), negation, self._reported_speech()),
            len(Symbol),
        )

    def _after_cue(
        self,
        cue: Symbol,
        head: Symbol,
        near: float,
        far: float,
        ends_at_pause: bool = False,
    ) -> Transducer:
        """Build a transducer that rewrites ``head`` as an attack, weighted by whether ``cue`` is in scope.

        The state is the remaining scope. A pause consumes no scope but ends a negation: "No, you idiot" is not negated.
        """

        def transition(remaining: int, symbol: int) -> tuple[int, int, float]:
            if symbol == head:
                return 0, Symbol.ATTACK, near if remaining else far
            if symbol == Symbol.PAUSE:
                return 0 if ends_at_pause else remaining, symbol, 1.0
            return self.scope if symbol == cue else max(remaining - 1, 0), symbol, 1.0

        return Transducer(0, transition)

    def _target(self) -> Transducer:
        """Build a transducer that applies a one-time boost when an attack and a target are in scope of each other.

        The state is the more recent of the two symbols and its remaining scope.
        """

        def transition(
            state: tuple | None, symbol: int
        ) -> tuple[tuple | None, int, float]:
            if state is None or symbol == Symbol.PAUSE:
                return state, symbol, 1.0
            last_symbol, remaining = state
            if symbol not in (Symbol.ATTACK, Symbol.TARGET):
                return (
                    (last_symbol, remaining - 1) if remaining > 1 else (Symbol.WORD, 0),
                    symbol,
                    1.0,
                )
            if remaining and last_symbol != symbol:
                return None, symbol, self.targeted
            return (symbol, self.scope), symbol, 1.0

        return Transducer((Symbol.WORD, 0), transition)

    def _reported_speech(self) -> Transducer:
        """Build a transducer that discounts an attack after a reporting verb or an opening quotation mark.

        First-person reports such as "I told you" are not discounted, since they express the speaker's own view.
        The state is the most recent cue and whether a quotation is open.
        """

        def transition(
            state: tuple[int, bool], symbol: int
        ) -> tuple[tuple[int, bool], int, float]:
            cue, in_quotes = state
            weight = (
                self.reported
                if symbol == Symbol.ATTACK and (cue == Symbol.REPORT or in_quotes)
                else 1.0
            )
            if cue != Symbol.REPORT:
                is_cue = (
                    symbol == Symbol.SPEAKER
                    or symbol == Symbol.REPORT
                    and cue != Symbol.SPEAKER
                )
                cue = symbol if is_cue else Symbol.WORD
            return (cue, in_quotes != (symbol == Symbol.QUOTE)), symbol, weight

        return Transducer((Symbol.WORD, False), transition)

    def _cue_symbols(self, vocabulary: pa.Array) -> np.ndarray:
        cues = {".": Symbol.STOP, ",": Symbol.PAUSE, '"': Symbol.QUOTE}
        cues |= {
            word: symbol
            for symbol, cue_words in self.cues.items()
            for word in cue_words.split()
        }
        return np.array([*cues.values(), Symbol.WORD], np.int8)[
            find_indices(vocabulary, list(cues))
        ]


def select_scored_clauses(clauses: Iterable[Clause]) -> Iterator[Clause]:
    """Yield every direct attack, plus the highest-weighted discounted clause of each text.

    Discounted clauses do not accumulate, so a manual that repeats "kill the process" or a court report full of
    quotations scores no higher than one such sentence.
    """
    for _, text_clauses in groupby(clauses, attrgetter("owner")):
        top_discounted = None
        for clause in text_clauses:
            if clause.weight >= 1:
                yield clause
            elif top_discounted is None or clause.weight > top_discounted.weight:
                top_discounted = clause
        if top_discounted:
            yield top_discounted


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without apostrophes, plus the tokens ``.`` (end of clause), ``,`` and ``"``.

    French elisions such as "d'idiot" are split into two tokens.
    """
    texts = pc.utf8_lower(texts)
    for pattern, replacement in [
        (r"[^\p{L}\p{N}\p{M} .,!?;\n。'’\"“”„«»]+", " "),
        (r"['’]re\b", " are"),
        (r"\b([cdjlmnst]|qu)['’]", r"\1 "),
        (r"['’]", ""),
        (r"[\"“”„«»]", ' " '),
        (r"[!?;\n。]", "."),
    ]:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words.of(
        pc.replace_substring(pc.replace_substring(texts, ".", " . "), ",", " , ")
    )


def find_indices(strings: pa.Array, lookup_values: list[str]) -> np.ndarray:
    """Return the index of each string in ``lookup_values``, or -1 if it is not found."""
    return (
        pc.index_in(strings, pa.array(lookup_values, strings.type))
        .fill_null(-1)
        .to_numpy()
    )

"""A weighted finite-state grammar for detecting abusive clauses.

Each token is mapped to a role symbol. Two transducers detect insults and threats, and three more reweight
each match for its target, negation and reported speech. They are composed into a single transducer,
so processing a clause takes one transition per token.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import itemgetter

from musterbook.llm.transducers import Arc, Transducer

# English words grouped by their role in a clause. Insults in any language are also learned from labeled data.
ROLE_WORDS = {
    "insult": """asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fool idiot idiotic idiots imbecile
        jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless""",
    "intensifier": "absolute complete damn fucking really so such total totally utter utterly",
    "intent": "gonna going i'll shall should wanna want we'll will",
    "violence": "beat choke destroy hurt kill murder punch shoot stab strangle",
    "addressee": "u ur you you'll you're you've your yours yourself yourselves",
    "third_person": "he he's her him she she's them they they're",
    "speaker": "i i'm me myself",
    "negation": "ain't aren't can't didn't doesn't don't isn't never nobody not wasn't weren't won't wouldn't",
    "report": "alleged called claimed claims quoted reported said says shouted tweeted wrote yelled",
    "quote": '" “ ” „ « »',
    "pause": ", : although because but",
}
PLAIN, ABUSE, THREAT = "plain", "abuse", "threat"
_MATCH_KINDS = (ABUSE, THREAT)

# Number of tokens for which a target, intent or negation stays in scope.
_CONTEXT_WINDOW = 4
# Base threat weights (stated intent, imperative), followed by the context multipliers.
_ANNOUNCED, _COMMANDED = 4.0, 3.0
_INTENSIFIED = 1.25
_NEGATED = 0.05
_REPORTED = 0.1
_TARGET_WEIGHTS = {"addressee": 3.0, "third_person": 2.0, "speaker": 0.25}

_STEM_LENGTH = 5
_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)*|[\"“”„«»,:]")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\s][^.!?;\n]*")


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and the punctuation marks used by the grammar."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def stem_of(token: str) -> str | None:
    """Return the wildcard lexicon key (prefix plus `*`) covering a token's inflections, or None if it is too short."""
    return f"{token[:_STEM_LENGTH]}*" if len(token) >= _STEM_LENGTH else None


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    """Tag an insult as abuse, with a higher weight after an intensifier or another insult."""
    if symbol == "insult":
        return True, ABUSE, _INTENSIFIED if intensified else 1.0
    return symbol == "intensifier", symbol, 1.0


def _threat_transition(state: tuple[str, float, int], symbol: str) -> Arc:
    """Emit a threat when a person follows a violent verb used with stated intent or as a clause-initial imperative."""
    expected, weight, reach = state
    if symbol == "intent":
        return ("verb", _ANNOUNCED, _CONTEXT_WINDOW), symbol, 1.0
    if reach and expected == "verb" and symbol == "violence":
        return ("victim", weight, 1), symbol, 1.0
    if reach and expected == "victim" and symbol in ("addressee", "third_person"):
        return ("", 0.0, 0), THREAT, weight
    return (expected, weight, reach - 1) if reach > 1 else ("", 0.0, 0), symbol, 1.0


def _target_transition(state: tuple[float, int], symbol: str) -> Arc:
    """Weight abuse by the most recently mentioned person in the context window."""
    factor, reach = state
    if symbol in _TARGET_WEIGHTS:
        return (_TARGET_WEIGHTS[symbol], _CONTEXT_WINDOW), symbol, 1.0
    if symbol in (ABUSE, "intensifier"):
        return state, symbol, factor if symbol == ABUSE else 1.0
    return (factor, reach - 1) if reach > 1 else (1.0, 0), symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight matches in the scope of a negation. A pause or a second negation ends the scope."""
    if symbol == "negation":
        return 0 if reach else _CONTEXT_WINDOW, symbol, 1.0
    if symbol in _MATCH_KINDS:
        return reach, symbol, _NEGATED if reach else 1.0
    return 0 if symbol == "pause" else max(reach - 1, 0), symbol, 1.0


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Downweight matches inside quotes or after a reporting verb, since they are reported speech."""
    if symbol == "quote":
        return "own" if voice == "quoted" else "quoted", symbol, 1.0
    if symbol == "report" and voice == "own":
        return "indirect", symbol, 1.0
    return (
        voice,
        symbol,
        _REPORTED if symbol in _MATCH_KINDS and voice != "own" else 1.0,
    )


def build_transducers() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    rules = [
        (False, _insult_transition),
        (("verb", _COMMANDED, 2), _threat_transition),
        ((1.0, 0), _target_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
    ]
    return [
        Transducer.from_rule([*ROLE_WORDS, PLAIN, *_MATCH_KINDS], start, rule)
        for start, rule in rules
    ]


class AbuseGrammar:
    """The composed grammar, plus a lexicon that maps each insult word or stem to a weight from 0 to 1."""

    def __init__(self, insults: Mapping[str, float]):
        self.insults = dict(insults)
        self._machine = reduce(Transducer.compose, build_transducers())
        self._role_of = {
            word: role
            for role, words in ROLE_WORDS.items()
            if role != "insult"
            for word in words.split()
        }
        self._trigger_words = {*self.insults, *ROLE_WORDS["violence"].split()}
        self._trigger_stems = {
            entry[:-1] for entry in self.insults if entry.endswith("*")
        }

    def read(self, text: str) -> tuple[int, list[tuple[int, int, str, float]]]:
        """Return the token count and the matched clauses as (start, end, highest-weighted kind, total weight)."""
        tokens = tokenize(text)
        return len(tokens), (
            list(self._matched_clauses(text)) if self._can_match(tokens) else []
        )

    def _can_match(self, tokens: list[str]) -> bool:
        stems = map(itemgetter(slice(_STEM_LENGTH)), tokens)
        return not (
            self._trigger_words.isdisjoint(tokens)
            and self._trigger_stems.isdisjoint(stems)
        )

    def _matched_clauses(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        for clause in _CLAUSE_PATTERN.finditer(text):
            if not self._can_match(tokens := tokenize(clause[0])):
                continue
            severity = {
                word: max(self.insults.get(word, 0), self.insults.get(stem_of(word), 0))
                for word in tokens
            }
            roles = [
                self._role_of.get(token, "insult" if severity[token] else PLAIN)
                for token in tokens
            ]
            matches = [
                (weight * severity[token] if kind == ABUSE else weight, kind)
                for token, (kind, weight) in zip(
                    tokens, self._machine.run(roles), strict=True
                )
                if kind in _MATCH_KINDS
            ]
            if matches:
                yield *clause.span(), max(matches)[1], sum(
                    weight for weight, _ in matches
                )

"""Weighted lexicon with homoglyph and leetspeak normalization, matched by a single Aho-Corasick automaton."""

import math
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick

# Maps each Latin letter to the lowercase Cyrillic and Greek letters that resemble it in upper or lower case.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Maps each letter to the digits and symbols that replace it in leetspeak.
SUBSTITUTES = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# Common English insults, and an allowlist of harmless phrases that contain one.
INSULTS = (
    "cretin",
    "idiot*",
    "imbecile*",
    "loser*",
    "moron*",
    "scum",
    "scumbag*",
    "stupid*",
)
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "no stupid questions",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Defaults for an unfitted lexicon: a single insult is enough to reject a text of up to 100 words.
DEFAULT_WEIGHT = 8.0
DEFAULT_BIAS = -4.0

_LOOKALIKE_TO_ASCII = {
    ord(char): letter
    for table in (HOMOGLYPHS, SUBSTITUTES)
    for letter, chars in table.items()
    for char in chars
}
_STANDALONE_NUMBER = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")
_SPACES = re.compile("  +")


def _normalize_character(char: str) -> str:
    """Normalize a character to plain lowercase. Invisible characters are dropped and separators become spaces."""
    visible = (
        part
        for part in unicodedata.normalize("NFKD", char)
        if unicodedata.category(part) not in ("Mn", "Cf")
    )
    normalized = "".join(visible).lower().translate(_LOOKALIKE_TO_ASCII)
    return "".join(
        part if unicodedata.category(part)[0] in "LMN" else " " for part in normalized
    )


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, _normalize_character(chr(code_point)))


_NORMALIZATION_TABLE = _NormalizationTable()


def fold(text: str) -> str:
    """Normalize case, accents, invisible characters, homoglyphs and leetspeak, and join words with single spaces.

    Standalone numbers are not leetspeak, so they become the placeholder "2", a digit that maps to no letter.
    """
    return _SPACES.sub(
        " ", _STANDALONE_NUMBER.sub("2", text).translate(_NORMALIZATION_TABLE)
    ).strip()


def _build_pattern(entry: str) -> str:
    """Build the space-delimited search pattern for an entry. A trailing ``*`` makes its last word a prefix match."""
    return " " + fold(entry) + ("" if entry.endswith("*") else " ")


class Matcher:
    """Finds all terms and exception phrases in one pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        pattern_to_index = {
            _build_pattern(term): term_index for term_index, term in enumerate(terms)
        }
        pattern_to_index |= dict.fromkeys(map(_build_pattern, exceptions))
        self._automaton = ahocorasick.Automaton()
        for pattern, term_index in pattern_to_index.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term_index))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[int]:
        """Return the term index of each match that is not contained in an exception phrase."""
        matches = (
            list(self._automaton.iter(f" {normalized_text} "))
            if len(self._automaton)
            else []
        )
        exception_spans = [
            (end - length, end)
            for end, (length, term_index) in matches
            if term_index is None
        ]
        exception_ends = [end for _, end in exception_spans]
        min_starts = [
            *accumulate(
                (start for start, _ in reversed(exception_spans)), min, initial=math.inf
            )
        ][::-1]
        return [
            term_index
            for end, (length, term_index) in matches
            if term_index is not None
            and end - length < min_starts[bisect_left(exception_ends, end)]
        ]


def length_factor(normalized_text: str, pivot: float) -> float:
    """Return the length normalization factor for a match: nearly 1 for short texts and 0.5 at ``pivot`` words."""
    return pivot / (normalized_text.count(" ") + 1 + pivot)


@dataclass(frozen=True)
class Lexicon:
    """A linear model: a text's log-odds are ``bias`` plus the sum of its match weights scaled by ``length_factor``.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix match.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, DEFAULT_WEIGHT)
    )
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    bias: float = DEFAULT_BIAS
    pivot: float = 100.0

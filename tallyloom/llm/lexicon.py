"""Weighted lexicon matching on text normalized to undo homoglyph and leetspeak obfuscation."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import ahocorasick

# Maps digits and lowercase Cyrillic and Greek letters to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw", strict=True)),
    **dict(zip("αβεικμνορτυχ", "abeikmvoptux", strict=True)),
    **dict(zip("0134578", "oieastb", strict=True)),
}
# Leetspeak symbols are decoded only as part of a word; elsewhere they are punctuation.
_LEET_SYMBOL_MAP = str.maketrans("@$!", "asi")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")

# Match counts are normalized per this many words. It is also added to each text's length as
# smoothing, so that one match in a short text does not outweigh many in a long one.
LENGTH_UNIT = 100


@dataclass(frozen=True)
class Lexicon:
    """A set of weighted words and phrases.

    Terms match whole words, or word prefixes if they end in ``*``. Matches inside one of the
    ``exceptions`` are ignored. The log-odds that a text is toxic are ``bias`` plus the sum of each
    term's weight times its value from :meth:`LexiconMatcher.strengths`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Seed lexicon of common English insults, with exceptions for benign phrases that contain them.
DEFAULT_LEXICON = Lexicon(
    weights=dict.fromkeys(
        (
            "asshole* bastard* bitch* clown cretin* dimwit* disgusting dumbass* halfwit* idiot*"
            " imbecile* jerk loser losers moron* nitwit* pathetic scum scumbag* stupid trash"
            " vermin worthless"
        ).split()
        + ["go to hell", "kill yourself", "piece of shit", "shut up"],
        5.0,
    ),
    exceptions=(
        "circus clown",
        "clown fish",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's replacement."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if unicodedata.category(character) in ("Cf", "Mn"):
            replacement = ""
        else:
            replacement = (
                HOMOGLYPHS.get(character, character) if character.isalnum() else " "
            )
        self[code_point] = replacement
        return replacement


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode the symbols in a run of digits and symbols, or return a space if it is not leetspeak.

    Digits are mapped to letters later, by the normalization table.
    """
    text, characters = run.string, run[0]
    follows_letter = text[run.start() - 1 : run.start()].isalpha()
    precedes_letter = text[run.end() : run.end() + 1].isalpha()
    if not precedes_letter:
        characters = characters.rstrip("!")
    if (
        not (follows_letter and precedes_letter)
        and len(characters.strip("0123456789")) > 2
    ):
        return " "
    return (
        characters.translate(_LEET_SYMBOL_MAP)
        if follows_letter or precedes_letter
        else " "
    )


def normalize_and_tokenize(text: str) -> list[str]:
    """Split text into lowercase words, undoing obfuscation and removing invisible characters."""
    normalized = unicodedata.normalize("NFKC", text).lower()
    return (
        _LEET_PATTERN.sub(_decode_leetspeak, normalized)
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def _term_to_pattern(term: str) -> str:
    """Convert a term to a normalized search pattern that uses spaces as word boundaries."""
    return (
        f" {' '.join(normalize_and_tokenize(term))}{'' if term.endswith('*') else ' '}"
    )


def _build_automaton(patterns: Mapping[str, Any]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    # The newline sentinel keeps the automaton non-empty and never occurs in normalized text.
    for pattern, value in {"\n": None, **patterns}.items():
        if pattern.strip(" "):
            automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


class LexiconMatcher:
    """Matches lexicon terms and exception phrases using Aho-Corasick automata."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        self._terms = _build_automaton(
            {_term_to_pattern(term): term_id for term_id, term in enumerate(terms)}
        )
        self._exceptions = _build_automaton(
            {
                phrase: [
                    (len(phrase) - 1 - end, term_id)
                    for end, term_id in self._terms.iter(phrase)
                ]
                for phrase in map(_term_to_pattern, exceptions)
            }
        )

    def strengths(self, text: str) -> dict[int, float]:
        """Map each matched term's index to the square root of its length-normalized match count.

        The square root gives several distinct terms more weight than a single repeated term.
        """
        words = normalize_and_tokenize(text)
        normalized = f" {' '.join(words)} "
        matches = set(self._terms.iter(normalized))
        if matches:
            for end, nested_matches in self._exceptions.iter(normalized):
                matches.difference_update(
                    (end - offset, term_id) for offset, term_id in nested_matches
                )
        counts = Counter(sorted(term_id for _, term_id in matches))
        scale = LENGTH_UNIT / (len(words) + LENGTH_UNIT)
        return {term_id: math.sqrt(count * scale) for term_id, count in counts.items()}

"""Normalise obfuscated spellings used to evade word filters, such as homoglyphs and leetspeak, to a canonical form."""

from __future__ import annotations

import re
import unicodedata

# Maps Cyrillic and Greek letters to visually similar Latin letters.
HOMOGLYPHS = {
    **dict(
        zip(
            "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁһӏԛԝ",
            "abekmhopctyxsijabekmhopctyxsijdhlqw",
            strict=True,
        )
    ),
    **dict(
        zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχω", "abezhikmnoptyxabenikvoptuxw", strict=True)
    ),
}

# Maps leetspeak digits and symbols to letters. "1" can mean "i" or "l", so "l" is also normalised to "i".
LEET_SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi", strict=True))

_LEET_SYMBOLS = "@$!"
_LEET_RUN_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}][0-9{_LEET_SYMBOLS}]*")
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans(_LEET_SYMBOLS, " " * len(_LEET_SYMBOLS))


class TextNormaliser(dict):
    """Converts text to normalised words, each surrounded by single spaces. Character mappings are cached.

    Case, accents, invisible characters and styling are removed, and homoglyphs are mapped to Latin letters. Leetspeak
    is decoded only within words, so standalone numbers and trailing punctuation are not converted to letters.
    """

    def __call__(self, text: str | None) -> str:
        words = _LEET_RUN_PATTERN.sub(
            _decode_leet_run, f" {text or ''} ".translate(self)
        ).split()
        return f" {' '.join(words)} " if words else " "

    def __missing__(self, codepoint: int) -> str:
        folded = "".join(
            HOMOGLYPHS.get(char, char)
            for char in unicodedata.normalize("NFKD", chr(codepoint))
        ).casefold()
        visible = (
            char
            for char in folded
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        self[codepoint] = "".join(
            char if char.isalnum() or char in _LEET_SYMBOLS else " " for char in visible
        ).replace("l", "i")
        return self[codepoint]


def _decode_leet_run(match: re.Match) -> str:
    run = match[0]
    prev_char = match.string[match.start() - 1]
    next_char = match.string[match.end()]
    if next_char != " ":
        return (run.lstrip("!") if prev_char == " " else run).translate(
            _LEET_TO_LETTERS
        )
    if prev_char != " ":
        return run.rstrip(_LEET_SYMBOLS).translate(_LEET_TO_LETTERS)
    return run.translate(_SYMBOLS_TO_SPACES)

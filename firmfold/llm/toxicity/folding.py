"""Normalise common word obfuscations so that one lexicon entry matches all spelling variants."""

import re
import unicodedata

# Lower-case Cyrillic, Greek and Latin letters that resemble an ASCII letter in upper or lower case.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Digits and symbols that replace letters in leetspeak.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_HOMOGLYPH_TO_ASCII = {
    ord(char): letter for letter, chars in _HOMOGLYPHS.items() for char in chars
}
_LEET_TO_LETTER = {
    ord(char): letter for letter, chars in _LEET_SUBSTITUTIONS.items() for char in chars
}
_ASCII_SEPARATOR_TO_SPACE = {
    code: chr(code) if chr(code).isalnum() else " " for code in range(128)
}


def _compile_run_pattern(char_class: str) -> re.Pattern:
    """Compile ``[x]+`` as ``[x][x]*``: ``re`` only skips ahead to an unrepeated leading class."""
    return re.compile(f"[{char_class}][{char_class}]*")


_ACCENT_OR_INVISIBLE = _compile_run_pattern(
    "\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff"
)
_HOMOGLYPH_RUN = _compile_run_pattern("".join(_HOMOGLYPHS.values()))
_LEET_RUN = _compile_run_pattern("0-9@$!")
_WORD = re.compile(r"[^\W_]+")


def normalise_words(text: str) -> list[str]:
    """Tokenise text, normalising case, accents, invisible characters, homoglyphs and leetspeak."""
    text = unicodedata.normalize("NFKD", text).casefold()
    if not text.isascii():
        text = _ACCENT_OR_INVISIBLE.sub("", text)
        text = _HOMOGLYPH_RUN.sub(
            lambda run: run[0].translate(_HOMOGLYPH_TO_ASCII), text
        )
    text = _LEET_RUN.sub(_decode_leet, text)
    return (
        text.translate(_ASCII_SEPARATOR_TO_SPACE).split()
        if text.isascii()
        else _WORD.findall(text)
    )


def _decode_leet(run: re.Match) -> str:
    """Decode leetspeak within words only, keeping numbers and treating trailing symbols as punctuation."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEET_TO_LETTER)
    if text[start - 1 : start].isalpha():
        return run[0].rstrip("@$!").translate(_LEET_TO_LETTER) + " "
    return run[0]

"""Accent folding and normalization of string values and column names."""

import unicodedata
from typing import Literal

from civiclake.functions.quoting import literal

CaseMode = Literal["upper", "lower", "keep"]
SpaceMode = Literal["replace", "keep"]
SymbolMode = Literal["remove", "replace", "keep"]

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# ASCII transliterations of the letters and punctuation that Unicode does not decompose.
_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ł": "l",
    "Æ": "AE",
    "Œ": "OE",
    "Ø": "O",
    "Đ": "D",
    "Ł": "L",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "\N{EN DASH}": "-",
    "\N{EM DASH}": "--",
    "\N{NO-BREAK SPACE}": " ",
}
_LATIN_LETTERS = [letter for letter in map(chr, range(0xAA, 0x180)) if letter.isalpha()]
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def _strip_diacritics(letter: str) -> str:
    decomposed = unicodedata.normalize("NFKD", letter)
    return "".join(char for char in decomposed if char not in _COMBINING_MARKS)


_ASCII_FOLDINGS = _TRANSLITERATIONS | {
    letter: plain
    for letter in _LATIN_LETTERS
    if (plain := _strip_diacritics(letter)).isascii()
}
_SINGLE_CHAR_FOLDINGS = {
    source: plain for source, plain in _ASCII_FOLDINGS.items() if len(plain) == 1
}
_MULTI_CHAR_FOLDINGS = {
    source: plain for source, plain in _ASCII_FOLDINGS.items() if len(plain) > 1
}
_FOLDING_TABLE = str.maketrans(_ASCII_FOLDINGS | dict.fromkeys(_COMBINING_MARKS, ""))


def fold_accents(text: str) -> str:
    """Fold Latin letters, curly quotes and dashes to ASCII, keeping other scripts and symbols."""
    # ``translate`` deletes characters that have no replacement, which drops the combining marks.
    source_chars = literal("".join(_SINGLE_CHAR_FOLDINGS) + _COMBINING_MARKS)
    folded = f"translate({text}, {source_chars}, {literal(''.join(_SINGLE_CHAR_FOLDINGS.values()))})"
    for source, plain in _MULTI_CHAR_FOLDINGS.items():
        folded = f"replace({folded}, {literal(source)}, {literal(plain)})"
    is_ascii = f"octet_length({text}) = length({text})"
    return f"if({is_ascii}, {text}, {folded})"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def blank_to_null(text: str) -> str:
    """Trim spaces and convert an empty result to null."""
    return f"nullif(trim({text}), '')"


def sanitize(
    text: str,
    case: CaseMode = "upper",
    spaces: SpaceMode = "keep",
    symbols: SymbolMode = "remove",
) -> str:
    """Fold accents and strip whitespace, then apply ``case``, ``spaces`` and ``symbols`` in order.

    ``replace`` substitutes underscores. A symbol is any character other than a letter, digit,
    underscore or whitespace.
    """
    return _apply_options(strip(fold_accents(text)), case, spaces, symbols, WHITESPACE)


def clean_text(
    text: str,
    case: CaseMode = "upper",
    spaces: SpaceMode = "keep",
    symbols: SymbolMode = "remove",
) -> str:
    """Apply ``sanitize``, then strip any leading or trailing whitespace left by symbol removal."""
    if spaces == "replace":
        return strip(sanitize(text, case, spaces, symbols))
    return strip(_apply_options(fold_accents(text), case, spaces, symbols, WHITESPACE))


def sanitize_name(
    name: str,
    case: CaseMode = "lower",
    spaces: SpaceMode = "replace",
    symbols: SymbolMode = "replace",
) -> str:
    """Normalize a column name that is stored as data, such as in a file header."""
    return _apply_options(strip(fold_accents(name)), case, spaces, symbols, " ")


def normal_name(
    name: str,
    case: CaseMode = "lower",
    spaces: SpaceMode = "replace",
    symbols: SymbolMode = "replace",
) -> str:
    """Normalize a schema field name like ``sanitize_name``; takes and returns a name, not SQL."""
    name = name.translate(_FOLDING_TABLE).strip()
    name = {"upper": name.upper(), "lower": name.lower()}.get(case, name)
    if spaces == "replace":
        name = name.replace(" ", "_")
    if symbols not in ("remove", "replace"):
        return name
    replacement = "_" if symbols == "replace" else ""
    return "".join(
        char if char.isalpha() or char.isdecimal() or char in "_ " else replacement
        for char in name
    )


def _apply_options(
    text: str, case: CaseMode, spaces: SpaceMode, symbols: SymbolMode, whitespace: str
) -> str:
    if case in ("upper", "lower"):
        text = f"{case}({text})"
    if spaces == "replace":
        text = f"replace({text}, ' ', '_')"
    if symbols in ("remove", "replace"):
        # The cheap ASCII character class comes first and short-circuits for most characters.
        symbol_pattern = literal(r"[[^\w ]&&[^\p{L}\p{Nd}" + whitespace + "]]")
        text = f"regexp_replace({text}, {symbol_pattern}, {literal('_' if symbols == 'replace' else '')})"
    return text

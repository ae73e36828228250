"""SQL expressions for string lists serialized as ``['a', 'b']`` in flat files and raw tables."""

from collections.abc import Sequence

from civiclake.functions.quoting import literal


def print_list(array: str) -> str:
    """Serialize a string array as ``['a', 'b']``, without escaping. A null array stays null."""
    prefix = literal("['")
    separator = literal("', '")
    suffix = literal("']")
    serialized = f"concat({prefix}, array_join({array}, {separator}), {suffix})"
    return f"if(array_size({array}) = 0, '[]', {serialized})"


def list_to_text(printed: str) -> str:
    """Remove the brackets and single quotes from a serialized list, leaving ``a, b``."""
    for char in "[]'":
        printed = f"replace({printed}, {literal(char)})"
    return printed


def pieces(text: str, count: int) -> list[str]:
    """Split on commas and trim the first ``count`` parts; missing parts are empty strings."""
    return [
        f"trim(split_part({text}, ',', {position}))" for position in range(1, count + 1)
    ]


def first_containing(candidates: Sequence[str], keyword: str) -> str:
    """Return the first candidate that contains the keyword (case-sensitive), or null."""
    cases = (
        f"WHEN contains({value}, {literal(keyword)}) THEN {value}"
        for value in candidates
    )
    return f"CASE {' '.join(cases)} END"


def first_keyword(text: str, keywords: Sequence[str]) -> str:
    """Return the first of ``keywords`` that the string contains (case-sensitive), or null."""
    cases = (
        f"WHEN contains({text}, {keyword}) THEN {keyword}"
        for keyword in map(literal, keywords)
    )
    return f"CASE {' '.join(cases)} END"

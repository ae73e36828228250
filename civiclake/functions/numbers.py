"""SQL expressions for numeric conversions. Invalid or out-of-range values become null."""

from collections.abc import Callable

from civiclake.functions.quoting import literal

# Digits with an optional sign, fraction and surrounding spaces. Group 1 is the integer part.
_PLAIN_DECIMAL_PATTERN = literal(r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z")
_NUMBER_PATTERN = literal(
    r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)
_DIGITS_PATTERN = literal(r"\A[0-9]+\z")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def round_to_int(number: str) -> str:
    """Round to the nearest 32-bit integer, ties to even: 86.5 gives 86 and 87.5 gives 88."""
    in_range = f"rint({number}) >= {_INT_MIN} AND rint({number}) <= {_INT_MAX}"
    return f"CASE WHEN {in_range} THEN cast(rint({number}) AS int) END"


def nan_to_null(number: str) -> str:
    """Replace NaN with null, since Spark treats NaN as greater than any other value."""
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def is_plain_decimal(text: str) -> str:
    """Check for digits with an optional sign and fraction, ignoring surrounding spaces."""
    return f"({text} RLIKE {_PLAIN_DECIMAL_PATTERN})"


def parse_integer(text: str) -> str:
    """Parse the integer part of a plain decimal: ``' +57.9 '`` gives 57."""
    return f"try_cast(nullif(regexp_extract({text}, {_PLAIN_DECIMAL_PATTERN}, 1), '') AS bigint)"


def parse_digits(text: str) -> str:
    """Parse a digits-only string as a bigint."""
    return f"try_cast(regexp_extract({text}, {_DIGITS_PATTERN}, 0) AS bigint)"


def leading_integer(text: str) -> str:
    """Parse the leading digits of a string: ``007_a1.csv`` gives 7."""
    return f"try_cast(regexp_substr({text}, '^[0-9]+') AS bigint)"


def parse_number(text: str, data_type: str = "double") -> str:
    """Parse decimal or scientific notation. Unlike a cast, this rejects ``NaN`` and ``1d``."""
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN try_cast({text} AS {data_type}) END"


def truncate_number(text: str) -> str:
    """Parse with ``parse_number`` and truncate to a bigint, keeping full 64-bit precision."""
    return f"try_cast({parse_number(text, 'decimal(38, 18)')} AS bigint)"


def variant_to_integer(variant: str, string_parser: Callable[[str], str]) -> str:
    """Convert a variant to an integer: cast JSON integers, parse strings with ``string_parser``."""
    return f"""CASE schema_of_variant({variant})
        WHEN 'BIGINT' THEN bigint({variant}) WHEN 'STRING' THEN {string_parser(f"string({variant})")}
    END"""


def pad_identifier(number: str, width: int = 11, shortest: int = 9) -> str:
    """Cast a numeric identifier to a string and restore its leading zeros, up to ``width``.

    Values with fewer than ``shortest`` digits are probably placeholders and are not padded.
    Values longer than ``width`` are also left unchanged.
    """
    text = f"cast({number} AS string)"
    needs_padding = f"length({text}) >= {shortest} AND length({text}) < {width}"
    return f"if({needs_padding}, lpad({text}, {width}, '0'), {text})"

"""SQL expressions for date parsing and calendar quarters."""

from civiclake.functions.quoting import literal

_LEADING_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?![0-9])")
_ISO_DATE_PATTERN = literal("[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_date(text: str, strict: bool = False) -> str:
    """Parse the leading date of a string such as ``2024-3-31`` or ``2024-03-31T03:00``.

    Any other string, including an invalid date, yields null, or fails the job if ``strict``.
    """
    # Fast path: nearly all values are exactly YYYY-MM-DD and can be cast without the regex.
    is_iso_date = (
        f"octet_length({text}) = 10 AND instr({text}, '-') = 5"
        f" AND substr({text}, 8, 1) = '-' AND {text} >= '0001'"
    )
    parse_exprs = [
        f"CASE WHEN {is_iso_date} THEN try_cast({text} AS date) END",
        f"try_cast(regexp_substr({text}, {_LEADING_DATE_PATTERN}) AS date)",
    ]
    if strict:
        error_expr = f"raise_error(concat('Not a date: ', {text}))"
        parse_exprs.append(f"CASE WHEN {text} IS NOT NULL THEN {error_expr} END")
    return f"coalesce({', '.join(parse_exprs)})"


def find_date_text(text: str) -> str:
    """Extract the first substring in YYYY-MM-DD format, without validating the date."""
    return f"regexp_substr({text}, {_ISO_DATE_PATTERN})"


def quarter_start(date: str) -> str:
    """Truncate a date to the first day of its calendar quarter."""
    return f"trunc({date}, 'quarter')"


def quarter_index(date: str) -> str:
    """Return a sequential quarter index, so that consecutive quarters differ by 1."""
    return f"(year({date}) * 4 + quarter({date}))"

"""SQL expressions for parsing and validating raw JSON API responses."""

from civiclake.functions.quoting import literal, quote

# The default parser limits treat very long strings or numbers, or very deep nesting, as malformed.
NO_PARSER_LIMITS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"
_NONEMPTY_OBJECT_PATTERN = literal(r'\A\s*+\{\s*+"')


def parse_json(text: str, schema: str) -> str:
    """Parse strict JSON with the given schema and no size limits."""
    options = (_STRICT_JSON_OPTIONS | NO_PARSER_LIMITS).items()
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options)
    return f"from_json({text}, {literal(schema)}, map({options_sql}))"


def is_well_formed(text: str) -> str:
    """Check whether a string is exactly one JSON value. The result is never null.

    Spark's JSON functions ignore anything after the first value. To detect trailing content, the
    string is wrapped in an array with a sentinel, which must be parsed as the second element.
    """
    items = _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string")
    return f"(slice({items}, 2, 2) <=> array('{_END_SENTINEL}'))"


def is_filled_object(text: str) -> str:
    """Check whether a string is a well-formed, non-empty JSON object. The result is never null.

    Cheaper than ``is_well_formed``, because the object's fields are validated but not copied.
    """
    items = _parse_with_sentinel(
        text, f'{{"{_END_SENTINEL}": true}}', f"struct<{_END_SENTINEL}: boolean>"
    )
    return f"({text} RLIKE {_NONEMPTY_OBJECT_PATTERN} AND slice({items}.{_END_SENTINEL}, 2, 2) <=> array(true))"


def _parse_with_sentinel(text: str, sentinel: str, item_type: str) -> str:
    return parse_json(f"concat('[', {text}, ',{sentinel}]')", f"array<{item_type}>")


def extract_json_entries(document: str, key: str, entry_type: str) -> str:
    """Extract the objects in the JSON array or object under ``key`` as a typed array.

    Non-object items are dropped, and any other value under ``key`` yields an empty array. Each
    entry is parsed as a separate variant, so a type mismatch does not affect other entries and the
    entry count is unlimited. If an entry is too large for a variant or has duplicate keys, all
    entries are parsed from strings instead.
    """

    def extract_items(item_type: str) -> str:
        as_map = _extract_field_if_valid(document, key, f"map<string, {item_type}>")
        as_array = _extract_field_if_valid(document, key, f"array<{item_type}>")
        return f"coalesce(map_values({as_map}), {as_array})"

    from_variants = f"try_cast({extract_items('variant')} AS array<{entry_type}>)"
    objects = f"filter({extract_items('string')}, item -> startswith(item, '{{'))"
    from_strings = f"transform({objects}, item -> {parse_json('item', entry_type)})"
    return f"array_compact(coalesce({from_variants}, {from_strings}, array()))"


def _extract_field_if_valid(document: str, key: str, data_type: str) -> str:
    """Extract a JSON field, or null if any part of it does not match ``data_type``."""
    parsed = parse_json(document, f"{quote(key)} {data_type}, _corrupt_record string")
    field_expr = f"if(parsed._corrupt_record IS NULL, parsed.{quote(key)}, NULL)"
    return f"transform(array({parsed}), parsed -> {field_expr})[0]"

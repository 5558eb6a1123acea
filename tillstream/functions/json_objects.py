"""Strict parsing of messages that must each contain exactly one complete JSON object."""

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_malformed'
)"""
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]++[.eE])"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_TYPES_BY_FIRST_CHARACTER = (
    "map('s', 'string', 't', 'boolean', 'f', 'boolean', '{', 'object', '[', 'array')"
)


def parse_object(text: str, *fields: str) -> str:
    """Parse the top-level ``fields`` of ``text`` into a struct of strings, ignoring other fields."""
    schema = ", ".join(f"{field} string" for field in (*fields, "_malformed"))
    return f"from_json({_quote_numbers(text, fields) if fields else text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _quote_numbers(text: str, fields: tuple[str, ...]) -> str:
    """Quote numeric values of ``fields`` to avoid a lossy conversion to double in ``from_json``.

    Only complete, well-formed numeric values are quoted, so the message's validity is unchanged.
    """
    field_pattern = "|".join([*fields, r"\w*+\\u[\w\\]*+"])
    pattern = rf'("(?:{field_pattern})"\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])'
    return f"""if({text} RLIKE r'{_LOSSY_NUMBER_PATTERN}', regexp_replace({text}, r'{pattern}', '$1"$2"'), {text})"""


def is_single_object(text: str, parsed: str) -> str:
    """Check that ``text`` is exactly one JSON object, given its ``parse_object`` result ``parsed``.

    ``from_json`` stops after the first value, so it misses trailing text. The fast path, which covers
    nearly all messages, checks that the only closing brace is the last character. Other messages
    must parse as exactly one array element, both alone and followed by another element.
    """
    without_last_byte = f"string(substr(binary({text}), 1, octet_length({text}) - 1))"
    return rf"""coalesce({parsed} IS NOT NULL AND {parsed}._malformed IS NULL AND (
        startswith({text}, '{{') AND endswith({text}, '}}') AND NOT contains({without_last_byte}, '}}')
        OR {text} RLIKE r'^\s*\{{'
            AND json_array_length(concat('[', {text}, ']')) = 1
            AND json_array_length(concat('[', {text}, ',0]')) = 2
    ), false)"""


def field_types(text: str) -> str:
    """Return the distinct top-level (field, json_type) pairs of the valid JSON object ``text``.

    Every string is first prefixed with 's' so that a value's first character identifies its type.
    """
    prefixed_json = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"s$1"')"""
    type_lookup = f"try_element_at({_TYPES_BY_FIRST_CHARACTER}, left(entry.value, 1))"
    json_type = f"if(entry.value IS NULL, 'null', coalesce({type_lookup}, 'number'))"
    return f"""array_distinct(transform(
        map_entries(from_json({prefixed_json}, 'map<string, string>')),
        entry -> named_struct('field', substr(entry.key, 2), 'json_type', {json_type})
    ))"""

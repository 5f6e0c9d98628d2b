"""Strictly typed accessors for JSON stored as ``variant``, and helpers for building JSON text.

Spark's casts would coerce ``"1999"`` to a number. These helpers return null instead whenever a
value is missing or has a different JSON type.
"""

from __future__ import annotations

from gableworks.functions.basics import let

NUMBER_PATTERN = r"-?\d[\d.E+-]*+"

_STRICT_JSON_OPTIONS = """map('columnNameOfCorruptRecord', 'damaged', 'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"""


def parse_document(text: str, opening_bracket: str = "{") -> str:
    """Parse text that is exactly one JSON object (or array, if ``opening_bracket`` is ``[``); null otherwise.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash appended as a sentinel.
    """
    parsed_array = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_valid = rf"""{text} RLIKE r'^\s*\{opening_bracket}'
        AND try_variant_get(listed, '$[1]', 'bigint') = xxhash64({text})"""
    return let(
        "listed", parsed_array, f"IF({is_valid}, try_variant_get(listed, '$[0]'), NULL)"
    )


def parse_members(text: str, member_schema: str) -> str:
    """Parse a JSON object into a struct with the ``name: type`` fields in ``member_schema``.

    The result is null if the text is not exactly one object or a member has the wrong type. Spark
    limits a ``variant`` to 128 MiB; parsing this way applies the limit to each variant rather than to
    the whole text. As in :func:`parse_document`, a hash sentinel detects trailing content.
    """
    wrapped = (
        f"""concat('{{"pair":[', {text}, ',{{"_end":', xxhash64({text}), '}}]}}')"""
    )
    parsed = f"from_json({wrapped}, 'pair array<struct<{member_schema}, _end: string>>, damaged string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"parsed.damaged IS NULL AND get(parsed.pair, 1)._end = string(xxhash64({text}))"
    return let("parsed", parsed, f"IF({is_valid}, parsed.pair[0], NULL)")


def get_member(value: str, path: str) -> str:
    """Return the value at a dot-separated key path."""
    return f"try_variant_get({value}, '$.{path}')"


def as_list(value: str, path: str = "") -> str:
    """Return the elements of the JSON array at ``path``, or of ``value`` itself if no path is given."""
    return f"try_variant_get({value}, '${path and '.'}{path}', 'array<variant>')"


def as_members(value: str, path: str = "") -> str:
    """Return the JSON object at ``path``, or ``value`` itself if no path is given, as a map."""
    return f"try_variant_get({value}, '${path and '.'}{path}', 'map<string, variant>')"


def as_json(value: str) -> str:
    """Serialise a value as compact JSON, mapping JSON null to SQL null."""
    return f"IF(is_variant_null({value}), NULL, to_json({value}))"


def as_typed(value: str, sql_type: str) -> str:
    """Cast a scalar to ``sql_type`` if its JSON type matches. Dates and UTC timestamps must be ISO strings."""
    date_pattern = r"^(?!0000)\d{4}-\d\d-\d\d"
    if sql_type == "date":
        return rf"try_cast(regexp_extract({as_typed(value, 'string')}, r'{date_pattern}\z', 0) AS date)"
    if sql_type == "timestamp":
        timestamp_text = rf"regexp_substr({as_typed(value, 'string')}, r'{date_pattern}T\d\d:\d\d:\d\d(\.\d+)?\z')"
        return f"try_cast(concat({timestamp_text}, 'Z') AS timestamp)"
    type_check = {
        "string": "= 'STRING'",
        "boolean": "= 'BOOLEAN'",
        "int": "= 'BIGINT'",
        "bigint": "= 'BIGINT'",
        "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
    }[sql_type]
    return f"IF(schema_of_variant({value}) {type_check}, try_cast({value} AS {sql_type}), NULL)"


def triple_pattern(element_pattern: str) -> str:
    """Build a regex that matches a compact JSON array of exactly three elements."""
    return rf"\[{element_pattern},{element_pattern},{element_pattern}\]"


def has_nesting_depth(text: str, depth: int, pattern: str) -> str:
    """Check that compact JSON text is non-empty arrays nested ``depth`` deep, with leaves matching ``pattern``."""
    for _ in range(depth):
        pattern = rf"\[(?:{pattern},?+)++\]"
    return f"{text} RLIKE r'^{pattern}$'"


def quote_string(text: str) -> str:
    """Encode a string as a JSON string literal."""
    return f"btrim(to_json(array({text})), '[]')"


def to_json_array(json_strings: str) -> str:
    """Join an array of serialised JSON values into one JSON array."""
    return f"concat('[', array_join({json_strings}, ','), ']')"


def with_member(object_text: str, key: str, value_text: str) -> str:
    """Prepend a member to a compact JSON object, leaving it unchanged if the value is null."""
    suffix = f"IF({object_text} = '{{}}', '', ','), substr({object_text}, 2)"
    return f"""coalesce(concat('{{"{key}":', {value_text}, {suffix}), {object_text})"""

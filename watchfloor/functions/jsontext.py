"""Strict parsing of untrusted JSON in string columns.

By default, ``from_json`` accepts single quotes, ignores content after the first value and returns partial
results for malformed documents. Feeds, plans and model responses require all-or-nothing parsing.
"""

import secrets

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"

# A random key that stored input cannot predict.
_SENTINEL = secrets.token_hex(8)

# Matches a JSON string literal, including its quotes.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_strict(text: str, schema: str) -> str:
    """Parse ``text`` as the Spark type ``schema``, returning null unless it is one complete, matching JSON value.

    Where ``schema`` expects a string, other JSON values are returned as compact JSON text. For duplicate object keys,
    a struct keeps the last value, a map keeps all values, and a variant fails to parse.
    """
    # Wrap the text in a map between two sentinel keys. Trailing content causes a syntax error or a third entry, and
    # input that closes the map early cannot forge another with both sentinels. One parse therefore fully validates it.
    envelope = (
        f"""concat('{{"sealed":{{"{_SENTINEL}":', {text}, ',"{_SENTINEL}":null}}}}')"""
    )
    parsed = f"from_json({envelope}, 'sealed map<string, {schema} >, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"envelope.broken IS NULL AND map_keys(envelope.sealed) = array('{_SENTINEL}', '{_SENTINEL}')"
    return f"transform(array({parsed}), envelope -> if({is_valid}, map_values(envelope.sealed)[0], NULL))[0]"


def extract_json_object(response: str) -> str:
    """Extract the text from the first '{' to the last '}' of ``response``, dropping surrounding prose and code fences."""
    return rf"regexp_extract({response}, r'(?s)\A[^{{]*+(\{{.*\}})', 1)"


def preserve_float_literals(json: str) -> str:
    """Rewrite numbers like ``1.0`` as ``1.0e0``; a variant would otherwise serialize them as ``1``."""
    next_float_pattern = (
        rf'\G(?:[^".]++|{_JSON_STRING_PATTERN}|\.(?!0++[^0-9eE]))*+\.0++'
    )
    return f"if(contains({json}, '.0'), regexp_replace({json}, r'{next_float_pattern}', '$0e0'), {json})"


def elements(json: str) -> str:
    """Return each element of a JSON array as JSON text, or null if ``json`` is not an array."""
    blanked_values = f"from_json({_blank_strings(json)}, 'array<string>')"
    return f"zip_with({parse_json_strict(json, 'array<string>')}, {blanked_values}, (plain, blank) -> {_to_compact_json('plain', 'blank')})"


def members(json: str) -> str:
    """Map each key of a JSON object to its last value as JSON text, or return null if ``json`` is not an object."""
    blanked_values = (
        f"map_values(from_json({_blank_strings(json)}, 'map<string, string>'))"
    )
    entry = f"named_struct('key', plain.key, 'value', {_to_compact_json('plain.value', 'blank')})"
    entries = f"zip_with(map_entries({parse_json_strict(json, 'map<string, string>')}), {blanked_values}, (plain, blank) -> {entry})"
    last_per_key = "filter(pairs, (pair, at) -> NOT array_contains(slice(pairs.key, at + 2, size(pairs)), pair.key))"
    deduplicated = (
        f"if(size(array_distinct(pairs.key)) = size(pairs), pairs, {last_per_key})"
    )
    return f"transform(array({entries}), pairs -> map_from_entries({deduplicated}))[0]"


def decode_json_string(json: str) -> str:
    """Decode a JSON string literal, returning null for any other JSON type."""
    return f"""if(startswith({json}, '"'), CAST(parse_json({json}) AS string), NULL)"""


def json_to_text(json: str) -> str:
    """Convert a JSON value to text: strings are decoded, JSON null becomes SQL null and other values stay JSON."""
    return f"coalesce({decode_json_string(json)}, if({json} = 'null', NULL, {json}))"


def encode_json_string(text: str) -> str:
    """Encode ``text`` as a quoted and escaped JSON string."""
    return f"to_json(CAST({text} AS variant))"


def _blank_strings(json: str) -> str:
    return f"""regexp_replace({json}, r'{_JSON_STRING_PATTERN}', '""')"""


def _to_compact_json(value: str, blanked_value: str) -> str:
    """Rebuild compact JSON from a value parsed as a string twice: once unchanged and once with all strings emptied.

    The second parse is needed to distinguish the string ``"[]"`` from an array.
    """
    return f"if({blanked_value} = '', {encode_json_string(value)}, coalesce({value}, 'null'))"

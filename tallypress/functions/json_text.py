"""Strict, type-aware parsing of untrusted JSON with Spark's built-in parser.

``from_json`` alone ignores trailing text and turns both ``0`` and ``"0"`` into the same string,
while ``parse_json`` rejects duplicate keys. To preserve types, every JSON string is prefixed with a
marker character. A parsed value was a string if and only if it starts with the marker.

There is no limit on string, key or number length or on nesting depth. Parsing takes linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER = "s"
# The optional closing quote and possessive quantifiers keep matching linear on truncated input.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "flawed",
}

# Some parser limits are not configurable. Input of up to this many bytes cannot reach them.
_MAX_SAFE_LENGTH = 900
# These rewrites fit any input within those limits without changing its validity or the extracted
# values. They expect strings delimited by U+0001 and U+0002, which never occur in valid JSON.
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_COLON = r"[ \t\r\n]*+:[ \t\r\n]*+"
_TRUNCATION_RULES = {
    # Blank out oversized keys, which callers never request.
    rf'\x01(?=[^\x02]{{{_MAX_SAFE_LENGTH}}})"{_STRING_CONTENT_PATTERN}"(?=\x02{_COLON})': '""',
    # Move nested arrays and objects under an empty key, so they are validated but not copied.
    rf"\x02{_COLON}(?=[\[{{])": '\x02:false,"":',
    # Truncate numbers to 20 digits, which already overflows a bigint.
    r"(\x01[^\x02]*+)|([0-9]{20})[0-9]*+": "$1$2",
    r"[\x01\x02]": "",
}

# JSON's two-character escapes: maps each character to the one that follows the backslash.
_SHORT_ESCAPES = dict(zip('"\\/\b\f\n\r\t', '"\\/bfnrt'))


def is_valid_json(json: Column) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null."""
    # Only a single value is valid both as an object member and as the contents of an array.
    wrapped = F.format_string(
        '{"member":%1$s,"items":[%1$s],"end":true}', _add_markers(json)
    )
    return json.isNotNull() & _parse(wrapped, "`end` boolean")["end"].isNotNull()


def parse_object(json: Column, *names: str) -> Column:
    """Parse the named top-level members, keeping the last value for duplicate keys.

    Store the result in a column and read it with the accessor functions below.
    """
    fields = ", ".join(f"`{_MARKER}{name}`: string" for name in names)
    # The "end" sentinel has no marker, so the input cannot spoof it. If it appears in the second
    # element, the input was a single value and did not close the array early.
    wrapped = F.concat(
        F.lit('{"items":['), _add_markers(json), F.lit(',{"end":true}]}')
    )
    return _parse(wrapped, f"items array<struct<{fields}, `end`: boolean>>")["items"]


def is_object(parsed: Column) -> Column:
    """Check whether the input was exactly one valid JSON object. Never returns null."""
    return F.get(parsed, 1)["end"].isNotNull() & F.get(parsed, 0).isNotNull()


def has_member(parsed: Column, name: str) -> Column:
    """Check whether the member is present and not JSON null."""
    return _get_member(parsed, name).isNotNull()


def get_string_member(parsed: Column, name: str) -> Column:
    """Return the member's value if it is a string, otherwise null."""
    value = _get_member(parsed, name)
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))


def get_integer_member(parsed: Column, name: str) -> Column:
    """Return the member's value if it is an integer that fits in a bigint, otherwise null."""
    return _get_member(parsed, name).try_cast("long")


def to_ascii_json_string(text: Column) -> Column:
    """Serialize text in the service's JSON format: ASCII with escaped slashes, or ``null``."""

    def escape_unit(code_unit: Column) -> Column:
        result = F.when(F.lit(False), None)
        for character, escape_char in _SHORT_ESCAPES.items():
            result = result.when(
                code_unit == f"{ord(character):04x}", f"\\{escape_char}"
            )
        result = result.when(
            code_unit.between("0020", "007f"), F.char(F.conv(code_unit, 16, 10))
        )
        return result.otherwise(F.concat(F.lit("\\u"), code_unit))

    utf16_hex = F.lower(F.hex(F.encode(F.make_valid_utf8(text), "UTF-16BE")))
    escaped = F.array_join(
        F.transform(F.regexp_extract_all(utf16_hex, F.lit("...."), 0), escape_unit), ""
    )
    content = F.when(text.rlike(r'[^ -~]|["\\/]'), escaped).otherwise(text)
    return F.coalesce(F.concat(F.lit('"'), content, F.lit('"')), F.lit("null"))


def _get_member(parsed: Column, name: str) -> Column:
    return F.when(is_object(parsed), F.get(parsed, 0)[_MARKER + name])


def _add_markers(json: Column) -> Column:
    """Prefix each JSON string with the marker and rewrite long input to fit the parser's limits."""
    rewritten = F.regexp_replace(json, r"[\x01\x02]", "\x03")
    rewritten = F.regexp_replace(rewritten, _JSON_STRING, f'\x01"{_MARKER}$1\x02')
    for pattern, replacement in _TRUNCATION_RULES.items():
        rewritten = F.regexp_replace(rewritten, pattern, replacement)
    marked = F.regexp_replace(json, _JSON_STRING, f'"{_MARKER}$1')
    return F.when(F.octet_length(json) > _MAX_SAFE_LENGTH, rewritten).otherwise(marked)


def _parse(document: Column, fields: str) -> Column:
    """Parse the given fields of a JSON object, returning null if it is malformed."""
    parsed = F.from_json(document, f"{fields}, flawed string", _STRICT_JSON_OPTIONS)
    # The parser tolerates some errors and reports them only in ``flawed`` (the corrupt record).
    return F.get(F.filter(F.array(parsed), lambda record: record["flawed"].isNull()), 0)

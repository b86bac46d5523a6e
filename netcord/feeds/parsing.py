"""SQL expressions that parse a document's `body` and distinguish corrupt from oversized JSON.

Spark's parser stops after the first JSON value and ignores trailing text. To detect this, the body
is parsed as `[<body>,<checksum>]` and is valid only if the checksum is the second element.

The fast parser also rejects valid JSON with very long strings, numbers or keys, or very deep
nesting. The few bodies it rejects go through a fallback parser with relaxed limits.
"""

from __future__ import annotations

from netcord.functions.json_values import get

DOCUMENT_PATH = "$[0]"

# Spark builds values recursively, so deeper nesting could overflow an executor's stack.
MAX_DEPTH = 1500
# Parsed values are limited to 128 MiB. A body under this size cannot reach that limit.
MAX_SAFE_BYTES = 24 << 20
# The parser has a fixed key limit of 50,000 bytes. Keys longer than a quarter of that in characters
# are replaced with their hash, which is safe because no field we read has such a long name.
_LONG_KEY_LENGTH = 12_500
_UNLIMITED = 2**31 - 1

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STARTS_WITH_OBJECT = r"body RLIKE r'^\s*\{'"
_MAY_EXCEED_LIMITS = (
    rf"octet_length(body) > 1000 AND {_STARTS_WITH_OBJECT} AND body RLIKE r'\}}\s*+\z'"
)


def parse_body_expr() -> str:
    """Return SQL that parses the checksum-wrapped body as a VARIANT, or null on failure."""
    tokens = rf"""regexp_extract_all(body, r'(?s){_JSON_STRING_PATTERN}?(?:[ \t\r\n]*+:)?|[^"]++', 0)"""
    key = r"try_parse_json(rtrim(':', token))"
    shortened_token = f"""IF(startswith(token, '"') AND endswith(token, ':') AND len(token) > {_LONG_KEY_LENGTH},
        concat('"', md5({get(key, "$", "string")}), '":'), token)"""
    text = f"array_join(transform({tokens}, token -> {shortened_token}), '', 'not a string')"
    options = f"""map(
        'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}',
        'maxNestingDepth', '{MAX_DEPTH + 1}',
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""
    fallback_parse = f"from_json({_wrap_with_checksum(text)}, 'variant', {options})"
    fast_parse = f"try_parse_json({_wrap_with_checksum('body')})"
    return f"coalesce({fast_parse}, IF({_MAY_EXCEED_LIMITS}, {fallback_parse}, NULL))"


def is_corrupt(parsed: str) -> str:
    """Return a SQL predicate that is true if the body is not exactly one JSON object.

    The predicate is null if the body is too deeply nested or too large to validate.
    """
    brackets = (
        rf"""regexp_replace(body, r'(?s){_JSON_STRING_PATTERN}?|[^"\[\]{{}}]++', '')"""
    )
    exceeds_limits = f"""aggregate(
        transform(split({brackets}, ''), bracket -> IF(bracket IN ('[', '{{'), 1, -1)),
        array(0, 0),
        (depths, step) -> array(depths[0] + step, greatest(depths[1], depths[0] + step)),
        depths -> depths[0] = 0
            AND (depths[1] > {MAX_DEPTH} OR octet_length(body) > {MAX_SAFE_BYTES}))"""
    return f"""CASE
        WHEN {_STARTS_WITH_OBJECT} AND {get(parsed, "$[1]", "bigint")} = xxhash64(body) THEN false
        WHEN {parsed} IS NULL AND {_MAY_EXCEED_LIMITS} AND {exceeds_limits} THEN NULL
        ELSE true END"""


def _wrap_with_checksum(text: str) -> str:
    return f"concat('[', {text}, ',', xxhash64(body), ']')"

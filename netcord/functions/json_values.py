"""SQL fragments for reading loosely typed JSON stored in VARIANT columns.

Arguments and results are SQL strings. A feed's mapping expands to hundreds of expression nodes, and
building those as Column objects would cost one JVM call each.
"""

from __future__ import annotations

from collections.abc import Iterable

# Falsy JSON values as they appear when cast to string, excluding the empty string.
_FALSY_VALUES = "array('0', '0.0', '-0.0', 'false', '[]', '{}')"

# Maps Spark's non-numeric VARIANT types to JSON type names.
_JSON_TYPES = """map(
    'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'OBJECT', 'object', 'ARRAY', 'array'
)"""

_SHORT_INTEGER_PATTERN = r"r'^-?[0-9]{1,9}\z'"
_PLAIN_DECIMAL_PATTERN = r"r'^[+-]?[0-9]+(\.[0-9]+)?\z'"
_ISO_DATE_PATTERN = "'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def get(variant: str, path: str, data_type: str = "variant") -> str:
    """Return the value at a JSON path, or null if it is missing or not castable to `data_type`."""
    return f"try_variant_get({variant}, '{path}', '{data_type}')"


def extract_text_fields(variant: str, paths: Iterable[str]) -> str:
    """Extract dotted paths into a struct of strings in a single pass over an object.

    Strings are unchanged, JSON null becomes null, and other values are serialized as compact JSON.
    """
    return get(variant, "$", _struct_type([path.split(".") for path in paths]))


def _struct_type(paths: list[list[str]]) -> str:
    fields = []
    for name in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == name and path[1:]]
        fields.append(
            f"`{name}`: {_struct_type(child_paths) if child_paths else 'string'}"
        )
    return f"struct<{', '.join(fields)}>"


def members(variant: str) -> str:
    """Return a JSON object as a map, or null if the value is not an object."""
    return get(variant, "$", "map<string, variant>")


def count_object_keys(variant: str) -> str:
    """Return the number of keys in a JSON object, or 0 if the value is not an object."""
    # Read the values as empty structs to avoid copying them.
    return f"greatest(size({get(variant, '$', 'map<string, struct< >>')}), 0)"


def json_type(variant: str) -> str:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    spark_type = f"substring_index(schema_of_variant({variant}), '<', 1)"
    return f"coalesce(try_element_at({_JSON_TYPES}, {spark_type}), 'number')"


def is_truthy(text: str, variant: str) -> str:
    """Check that a value is not null, "", 0, false, [] or {}. The string "0" is truthy."""
    is_string = f"schema_of_variant({variant}) = 'STRING'"
    # Null does not short-circuit AND. The null check avoids a type lookup on missing values.
    has_text = f"{text} IS NOT NULL AND {text} != ''"
    return (
        f"({has_text} AND (NOT array_contains({_FALSY_VALUES}, {text}) OR {is_string}))"
    )


def to_int(text: str, variant: str) -> str:
    """Cast a number or plain decimal string to int, or null on failure.

    Rounds half away from zero.
    """
    is_number = f"{text} RLIKE {_PLAIN_DECIMAL_PATTERN} OR schema_of_variant({variant}) = 'DOUBLE'"
    return f"""CASE WHEN {text} RLIKE {_SHORT_INTEGER_PATTERN} THEN try_cast({text} AS INT)
        WHEN {is_number} THEN try_cast(try_cast({text} AS DECIMAL(10, 0)) AS INT) END"""


def to_date(text: str) -> str:
    """Parse a string's yyyy-MM-dd prefix as a date, or null on failure."""
    return f"IF({text} RLIKE {_ISO_DATE_PATTERN}, try_cast(left({text}, 10) AS DATE), NULL)"

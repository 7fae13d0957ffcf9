"""Strict parsing of JSON objects from raw bytes. Malformed input yields nulls instead of raising."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_unreadable_text"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def decode_utf8(col_name: str) -> Column:
    """Decode a binary or string column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def may_contain(json_text: Column, substring: Column | str) -> Column:
    """Return false only if no string in the JSON text can contain ``substring``, literally or escaped.

    A substring search is much cheaper than parsing, so selective jobs use this as a pre-filter.
    """
    return json_text.contains(substring) | json_text.contains("\\")


def parse_as_text(json_text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named JSON fields as strings. Inspect the result with ``is_valid_json_object`` and ``get_field``.

    Non-string fields are returned as compact JSON text.
    """
    return F.from_json(
        json_text,
        ", ".join(
            f"`{name}` STRING" for name in [*field_names, _CORRUPT_RECORD_COLUMN]
        ),
        _STRICT_JSON_OPTIONS,
    )


def is_valid_json_object(parsed: Column) -> Column:
    """Check whether the input to ``parse_as_text`` was a single valid JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def get_field(parsed: Column, field_name: str) -> Column:
    """Return a field from ``parse_as_text`` output, or null for a corrupt record, even if partially parsed."""
    return F.when(is_valid_json_object(parsed), parsed[field_name])


def parse_typed(json_text: Column, schema: str) -> Column:
    """Parse a JSON object into a STRUCT or MAP type, returning null for any other input.

    Fields that can't be cast are null. Declare a field as VARIANT if its JSON type matters.
    """
    return F.try_parse_json(json_text).try_cast(schema)


def json_string(variant: Column) -> Column:
    """Return a VARIANT's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_integer(variant: Column) -> Column:
    """Return a VARIANT's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def json_type(variant: Column) -> Column:
    """Return a VARIANT's JSON type name: string, number, boolean, object, array or null."""
    first_character = F.substring(F.to_json(variant), 1, 1)
    return (
        F.when(first_character == '"', "string")
        .when(first_character == "{", "object")
        .when(first_character == "[", "array")
        .when(first_character.isin("t", "f"), "boolean")
        .when(first_character == "n", "null")
        .when(first_character.isNotNull(), "number")
    )

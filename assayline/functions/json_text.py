"""Strict JSON parsing with built-in Spark functions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.columns import ColumnOrName, as_column
from assayline.schemas import DOUBLE, get_leaf_fields

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Strings that producers use for non-finite doubles, which JSON numbers cannot represent.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode a binary payload to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def is_json(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one standard JSON value, ignoring whitespace. Never null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the
    string is wrapped in an array with its own hash appended as a sentinel. The sentinel parses as
    the second element only if exactly one value precedes it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a string into a struct. Fields are null unless the input is a single JSON object."""
    return F.from_json(_reject_trailing_content(text), schema, _STRICT_JSON_OPTIONS)


def extract_object_fields(
    parsed: ColumnOrName, text: ColumnOrName, schema: StructType
) -> list[Column]:
    """Flatten a parsed object into one column per leaf field, null if missing or mistyped."""
    columns = []
    for path, data_type in get_leaf_fields(schema).items():
        value = reduce(lambda struct, name: struct[name], path, as_column(parsed))
        if data_type == DOUBLE:
            value = F.coalesce(value, _parse_non_finite_number(text, path))
        columns.append(value.alias("_".join(path)))
    return columns


def parse_object_as_map(text: ColumnOrName) -> Column:
    """Parse a string into a map of variants, or null if it is not a single JSON object."""
    return F.try_parse_json(_reject_trailing_content(text)).try_cast(
        "map<string,variant>"
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "number")
    )


def _reject_trailing_content(text: ColumnOrName) -> Column:
    """Return the string, or null if it could be a JSON object with trailing content.

    An object whose only closing brace is the last byte has no trailing content, so most messages
    skip a second parse. This fast path excludes nested objects because Spark tolerates errors
    inside them.
    """
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    is_flat = F.octet_length(F.substring_index(text, "{", 2)) == F.octet_length(text)
    return F.when(ends_at_first_brace & is_flat | is_json(text), as_column(text))


def _parse_non_finite_number(text: ColumnOrName, path: tuple[str, ...]) -> Column:
    raw_value = F.get_json_object(text, ".".join(("$", *path)))
    return F.when(
        raw_value.isin(*_NON_FINITE_LITERALS) & is_json(text),
        raw_value.try_cast("double"),
    )

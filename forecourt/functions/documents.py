"""Parse JSON file payloads.

Only the first JSON value in a file is parsed. An object yields one record and an array of objects
yields one per element. A blank file yields no records, and anything else is malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    ltrim,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    rtrim,
    size,
    split,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from forecourt.schemas import TEXT, build_schema

_UNPARSED_FIELD = "_unparsed_payload"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_JSON_WHITESPACE = " \t\r\n"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def _first_character(payload: Column) -> Column:
    return substring(ltrim(payload, lit(_JSON_WHITESPACE)), 1, 1)


def is_well_formed(payload: Column) -> Column:
    """Check whether the first JSON value is an object or an array of objects.

    An empty schema makes validation strict: with a non-empty one, Spark tolerates some syntax
    errors in field values and returns a partial record.
    """
    records = from_json(payload, ArrayType(StructType()), _STRICT_JSON_OPTIONS)
    return coalesce(forall(records, lambda record: record.isNotNull()), lit(False))


def is_malformed(payload: Column) -> Column:
    """Check whether the payload is neither blank nor well-formed."""
    return (_first_character(payload) != "") & ~is_well_formed(payload)


def parse_json_records(payload: Column, schema: StructType) -> Column:
    """Parse the payload into an array of ``schema`` structs with a trailing corrupt-record field.

    That field is null for valid records. A malformed file yields a single record with the raw
    payload in that field. Single-object files, the common case, are parsed only once.
    """
    record_schema = build_schema(schema, **{_UNPARSED_FIELD: TEXT})
    first_char = _first_character(payload)
    corrupt_record_options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _UNPARSED_FIELD,
    }
    valid_records = transform(
        from_json(payload, ArrayType(schema), _STRICT_JSON_OPTIONS),
        lambda record: record.withField(_UNPARSED_FIELD, lit(None).cast(TEXT)),
    )
    return (
        when(first_char == "", array())
        .when((first_char == "[") & is_well_formed(payload), valid_records)
        .otherwise(array(from_json(payload, record_schema, corrupt_record_options)))
    )


def remaining_json_lines(payload: Column) -> Column:
    """Return the lines after the first if it is a complete document (JSON Lines), else ``[]``."""
    text = ltrim(payload, lit(_JSON_WHITESPACE))
    first_line = rtrim(substring_index(text, "\n", 1), lit(_JSON_WHITESPACE))
    is_complete = first_line.substr(-1, 1).isin("}", "]") & is_well_formed(first_line)
    lines = split(text, "\n")
    return when(is_complete, F.slice(lines, 2, size(lines))).otherwise(array())


def parse_field_maps(payload: Column) -> Column:
    """Parse records into an array of field-to-value maps, or null if not well-formed."""
    return _parse_field_maps(payload, payload)


def parse_marked_field_maps(payload: Column) -> Column:
    """Parse like :func:`parse_field_maps`, prefixing every string and field name with a marker.

    The marker distinguishes ``"12"`` from ``12``, which would otherwise parse to the same string.
    """
    marked_json = regexp_replace(payload, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    return _parse_field_maps(payload, marked_json)


def _parse_field_maps(payload: Column, text: Column) -> Column:
    map_type = MapType(TEXT, TEXT)
    field_maps = when(
        _first_character(payload) == "[",
        from_json(text, ArrayType(map_type), _STRICT_JSON_OPTIONS),
    ).otherwise(array(from_json(text, map_type, _STRICT_JSON_OPTIONS)))
    return when(is_well_formed(payload), field_maps)


def deduplicate_keys(fields: Column) -> Column:
    """Deduplicate the keys of a parsed object, keeping the last value for each."""
    keys = map_keys(fields)
    reversed_entries = reverse(map_entries(fields))
    last_entries = transform(
        array_distinct(keys),
        lambda key: F.filter(reversed_entries, lambda e: e["key"] == key)[0],
    )
    has_duplicates = size(array_distinct(keys)) < size(fields)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)


def strip_string_marker(text: Column | str) -> Column:
    """Remove the marker prefix added by :func:`parse_marked_field_maps`."""
    return substr(text, lit(len(_STRING_MARKER) + 1))


def to_json_excluding(marked_fields: Column, excluded_names: Sequence[str]) -> Column:
    """Serialize a record from :func:`parse_marked_field_maps` to JSON, omitting the given fields."""

    def quote_string(text: Column) -> Column:
        return btrim(to_json(array(text)), lit("[]"))

    def serialize_entry(entry: Column) -> Column:
        value = coalesce(entry["value"], lit("null"))
        json_value = when(
            value.startswith(_STRING_MARKER), quote_string(value)
        ).otherwise(value)
        return concat(quote_string(entry["key"]), lit(":"), json_value)

    excluded_keys = [_STRING_MARKER + name for name in excluded_names]
    remaining_fields = map_filter(
        marked_fields, lambda key, _: ~key.isin(excluded_keys)
    )
    json_entries = transform(
        map_entries(deduplicate_keys(remaining_fields)), serialize_entry
    )
    marked_json = concat(lit("{"), array_join(json_entries, ","), lit("}"))
    return regexp_replace(
        marked_json, f'"{_STRING_MARKER}?+{_STRING_TOKEN[1:]}', '"$1"'
    )


def infer_json_type(marked_value: Column) -> Column:
    """Infer the JSON type of a value from :func:`parse_marked_field_maps`."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.startswith("{"), "object")
        .otherwise("number")
    )


def unquote_non_finite(text: Column) -> Column:
    """Strip the quotes Spark adds when it parses an unquoted NaN or Infinity as a string."""
    is_quoted = text.isin('"NaN"', '"Infinity"', '"-Infinity"')
    return when(is_quoted, btrim(text, lit('"'))).otherwise(text)

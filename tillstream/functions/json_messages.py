"""Strict JSON decoding against a declared schema, using only built-in expressions.

Plain `from_json` is too lenient: it accepts single quotes and ignores trailing content after the
first object. It also cannot distinguish malformed JSON from a well-formed message with one invalid
field. Here the text must be exactly one JSON object, and each field is then cast independently,
becoming null on failure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillstream.functions.columns import let
from tillstream.functions.times import parse_iso_instant
from tillstream.schemas import TIMESTAMP, STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_SENTINEL_FIELD = "_seal"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Maps a value's first character to its JSON type, after strings have been prefixed with "s".
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_raw_fields(text: Column, schema: StructType) -> Column:
    """Parse the fields in `schema` without casting. Return null unless `text` is one JSON object.

    In string fields, numbers and booleans are read as their text representation, while objects
    and arrays become null.
    """
    raw_types = {
        field.name: STRING if field.dataType in (STRING, TIMESTAMP) else VariantType()
        for field in schema
    }

    def nullify_nested_values(raw: Column) -> Column:
        cleaned = raw
        for name in (field.name for field in schema if field.dataType == STRING):
            # The parser returns nested values as strings. Reparse only those that look nested.
            field_json = F.to_json(
                F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
            )
            is_nested = (
                raw[name].startswith("{") | raw[name].startswith("[")
            ) & ~field_json.startswith('"')
            cleaned = cleaned.withField(
                name, F.when(is_nested, None).otherwise(raw[name])
            )
        return cleaned

    return let(
        _parse_complete_object(text, struct(**raw_types, **{_SENTINEL_FIELD: STRING})),
        nullify_nested_values,
    )


def cast_fields(
    raw: Column, schema: StructType, quoted_numbers: bool = False
) -> list[Column]:
    """Cast the output of `parse_raw_fields` to one column per field. Failed casts become null.

    In top-level fields, strings such as `"12.50"` are valid numbers only with `quoted_numbers`.
    """

    def cast_value(value: Column, target_type: DataType) -> Column:
        if target_type == STRING:
            return value
        if target_type == TIMESTAMP:
            return parse_iso_instant(value)
        if isinstance(target_type, ArrayType):
            return _convert_records(value, target_type.elementType)
        # `to_json` keeps the quotes around a string, so casting it to a number fails.
        return (
            value.try_cast(STRING) if quoted_numbers else F.to_json(value)
        ).try_cast(target_type)

    return [
        cast_value(raw[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def infer_field_types(text: Column) -> Column:
    """Return an array of `(field_name, json_type)` for a JSON object's top-level fields.

    For duplicate keys, the last occurrence is used. Parsing values as strings would make `"1"` and
    `1` indistinguishable, so every string literal, including keys, is first prefixed with a marker.
    """
    marked = F.regexp_replace(text, _STRING_LITERAL, '"s$1"')
    entries = F.map_entries(_parse_complete_object(marked, MapType(STRING, STRING)))

    def deduplicate_keys(reversed_entries: Column) -> Column:
        return F.filter(
            reversed_entries,
            lambda entry, index: F.array_position(reversed_entries["key"], entry["key"])
            == index + 1,
        )

    return F.transform(
        let(F.reverse(entries), deduplicate_keys),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _json_type(marked_value: Column) -> Column:
    json_type = F.when(marked_value.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_value.startswith(character), type_name)
    return json_type.otherwise("number")


def _parse_complete_object(text: Column, data_type: DataType) -> Column:
    # Parse the text as an array element between two sentinels. They hold the text's hash, so the
    # text cannot contain them. Both are at the expected indices only if it is exactly one value.
    text_hash = F.xxhash64(text).cast(STRING)
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    envelope_schema = struct(values=ArrayType(data_type), malformed=STRING)

    def unwrap_value(parsed: Column) -> Column:
        before, value, after = (F.get(parsed["values"], index) for index in range(3))
        sentinels_match = (before[_SENTINEL_FIELD] == text_hash) & (
            after[_SENTINEL_FIELD] == text_hash
        )
        return F.when(parsed["malformed"].isNull() & sentinels_match, value)

    return let(
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_value
    )


def _convert_records(value: Column, record_schema: StructType) -> Column:
    # Cast via strings, since a direct cast would coerce `true` to 1 and truncate 2.5 to an integer.
    string_schema = ArrayType(struct(**dict.fromkeys(record_schema.names, STRING)))
    return value.try_cast(string_schema).try_cast(ArrayType(record_schema))

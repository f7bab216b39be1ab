"""Strict JSON parsing on top of Spark's built-in parser.

By default, that parser ignores content after the first value, converts fractional numbers through
a double, and keeps the earlier value of a duplicate key if the later one has a different type.
Typical input is parsed once; only input that may hit one of these cases is reparsed on a slow path.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from airside.functions.binding import bind_once

# Randomly generated so that input data cannot spoof it.
_SENTINEL = f"m{secrets.token_hex(16)}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches the start of a JSON string that begins with a literal or escaped brace or bracket.
_QUOTED_JSON_START_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'
_VALUE_END_PATTERN = r"(?=\s*+[,}\]])"
_NON_INTEGER_PATTERN = r"(?:-0|-?\d++[.eE][-+eE\d]*+)"
_ROUND_TRIP_DOUBLE_PATTERN = r"-?(?:[1-9]\d{0,6}|0(?!\.000))\.(?:0|\d{0,6}[1-9])"
_REFORMATTED_NUMBER_PATTERN = rf"[:,\[]\s*+(?={_NON_INTEGER_PATTERN}{_VALUE_END_PATTERN})(?!{_ROUND_TRIP_DOUBLE_PATTERN}{_VALUE_END_PATTERN})"
# Group 1 spans from the previous match to the number in group 2, skipping over string literals.
_NEXT_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_NON_INTEGER_PATTERN})(?:\d++|[^"]))*+)([-+.eE\d]++)'
_MARKED_NUMBER_PATTERN = rf'(?:\\")?{_SENTINEL}([-+.eE\d]++){_SENTINEL}(?:\\")?'


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Call ``from_json`` with non-standard syntax disabled. Mistyped fields become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse the text in a wrapper with a trailing sentinel, so the parser consumes all of it."""
    element_schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    prefix = F.lit(f'{{"{_SENTINEL}":[')
    suffix = F.lit(f',{{"{_SENTINEL}":true}}]}}')
    return parse_json(F.concat(prefix, text, suffix), wrapper_schema)


def _is_valid_parse(framed: Column) -> Column:
    """Check whether the wrapper holds exactly one input object, with no field type mismatches."""
    only_sentinel_follows = F.slice(framed[_SENTINEL][_SENTINEL], 2, 2).eqNullSafe(
        F.lit([True])
    )
    return (
        framed[_CORRUPT_RECORD_COLUMN].isNull()
        & only_sentinel_follows
        & F.get(framed[_SENTINEL], 0).isNotNull()
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    return bind_once(_parse_with_sentinel(text, StructType()), _is_valid_parse)


def _parse_preserving_numbers(text: Column, schema: StructType) -> Column:
    """Parse into string leaf fields, temporarily quoting numbers to preserve their format."""
    quoted = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    restored = F.regexp_replace(
        F.to_json(parse_json(quoted, schema)), _MARKED_NUMBER_PATTERN, "$1"
    )
    return parse_json(restored, schema)


def _without_quoted_openings(text: Column) -> Column:
    """Mask a leading brace or bracket in strings so they are not mistaken for objects or arrays."""
    return F.regexp_replace(text, _QUOTED_JSON_START_PATTERN, '" ')


def _resolve_duplicate_keys(text: Column, parsed: Column, schema: StructType) -> Column:
    """Null out the nested fields of ``parsed`` whose last occurrence has the wrong type."""
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )

    def resolve_field(parse_results: Column, field: StructField) -> Column:
        value = parse_results["parsed"][field.name]
        if isinstance(field.dataType, StringType):
            return value
        expected_prefix = "[" if isinstance(field.dataType, ArrayType) else "{"
        return F.when(
            parse_results["last"][field.name].startswith(expected_prefix), value
        )

    last_values = parse_json(_without_quoted_openings(text), string_schema)
    return bind_once(
        F.struct(parsed.alias("parsed"), last_values.alias("last")),
        lambda parse_results: F.struct(
            *(resolve_field(parse_results, field).alias(field.name) for field in schema)
        ),
    )


def parse_json_object(
    text: Column, schema: StructType, exact_numbers: bool = True
) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one complete JSON object.

    Duplicate keys resolve to the last value, and nested fields of the wrong type become null.
    ``exact_numbers`` preserves numbers as written and requires all leaf fields to be strings.
    """
    parsed = (
        _parse_preserving_numbers(text, schema)
        if exact_numbers
        else parse_json(text, schema)
    )
    has_reformatted_number = (
        text.rlike(_REFORMATTED_NUMBER_PATTERN) if exact_numbers else F.lit(False)
    )

    def try_fast_path(framed: Column) -> Column:
        payload = F.get(framed[_SENTINEL], 0)
        fields = F.struct(*(payload[name].alias(name) for name in schema.fieldNames()))
        return F.when(_is_valid_parse(framed) & ~has_reformatted_number, fields)

    slow_path = F.when(
        is_json_object(text), _resolve_duplicate_keys(text, parsed, schema)
    )
    return F.coalesce(
        bind_once(_parse_with_sentinel(text, schema), try_fast_path), slow_path
    )


def element_openings(text: Column, field_name: str, elements: Column) -> Column:
    """Return a copy of the array field's ``elements`` in which only objects start with a brace.

    Parsing strips the quotes from string elements, so a string containing JSON looks like an
    object. The rare input that may contain such a string is reparsed with those braces masked.
    """
    masked = parse_json(_without_quoted_openings(text), f"{field_name} array<string>")[
        field_name
    ]
    is_ambiguous = elements.isNotNull() & (
        text.contains('"{') | text.contains('"\\u007')
    )
    return F.when(is_ambiguous, masked).otherwise(elements)

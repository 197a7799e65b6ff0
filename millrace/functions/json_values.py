"""Strict JSON parsing and type-checked accessors for parsed values.

Spark's parsers stop after the first value and ignore trailing content. To require exactly one JSON value,
the input is wrapped in an array that ends with a sentinel, and is accepted only if the sentinel is
parsed as the second element. The sentinel is random, so the input cannot forge it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON parsers allow 1,000 nesting levels, and the wrapper array uses one.
MAX_DEPTH = 999

_END = f"end_{secrets.token_hex(12)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))


def parse_with_sentinel(text: Column | str, fields_ddl: str) -> Column:
    """Parse a JSON object using `fields_ddl`. Store the result in a column and read it with `extract_parsed_object`.

    Unknown keys are ignored, and values of the wrong type become null. String fields accept any value as text.
    """
    return F.from_json(
        _with_sentinel(text),
        f"array<struct<{fields_ddl}, {_END}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )


def extract_parsed_object(parsed_column: str) -> Column:
    """Return the object parsed by `parse_with_sentinel`, or null unless the input was exactly one JSON object."""
    return F.when(F.get(parsed_column, 1)[_END], F.get(parsed_column, 0))


def parse_document(text: Column | str) -> Column:
    """Parse arbitrary JSON into a variant, returning null unless the input is exactly one JSON value.

    In a session configured by `prepare_session`, duplicate keys resolve to the last value. Input nested deeper than
    `MAX_DEPTH` also returns null.
    """

    def unwrap_value(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, f"$[1].{_END}", "boolean"),
            value_at(parsed, "$[0]"),
        )

    return F.transform(F.array(F.try_parse_json(_with_sentinel(text))), unwrap_value)[0]


def value_at(document: Column | str, path: str) -> Column:
    return F.try_variant_get(document, path, "variant")


def _type_at(document: Column | str, path: str) -> Column:
    return F.schema_of_variant(document if path == "$" else value_at(document, path))


def string_at(document: Column | str, path: str = "$") -> Column:
    """Return the JSON string at `path`, or null for any other type. The other accessors are equally strict."""
    return F.when(
        _type_at(document, path) == "STRING",
        F.try_variant_get(document, path, "string"),
    )


def integer_at(document: Column | str, path: str = "$") -> Column:
    """Return the number at `path` if it fits in 64 bits and has no fraction or exponent, otherwise null."""
    return F.when(
        _type_at(document, path) == "BIGINT",
        F.try_variant_get(document, path, "bigint"),
    )


def number_at(document: Column | str, path: str = "$") -> Column:
    is_number = F.substring_index(_type_at(document, path), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, F.try_variant_get(document, path, "double"))


def array_at(document: Column | str, path: str = "$") -> Column:
    return F.try_variant_get(document, path, "array<variant>")


def object_at(document: Column | str, path: str = "$") -> Column:
    return F.try_variant_get(document, path, "map<string, variant>")

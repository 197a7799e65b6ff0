"""Split CSV lines into cells, and infer and cast cell types.

These functions return SQL strings because a wide table needs hundreds of expressions, and SQL is planned in one call.
Casts are guarded by a regex because Spark's casts are too lenient, accepting padded values or `2024-3` as a date.
"""

from __future__ import annotations

from millrace.functions.sql_text import quote_text

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"

# The regex a cell must match to be cast to each type.
_TYPE_PATTERNS = {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], _INTEGER_PATTERN),
    **dict.fromkeys(["float", "double", "decimal"], _DECIMAL_PATTERN),
    "date": _DATE_PATTERN,
    **dict.fromkeys(["timestamp", "timestamp_ntz"], _TIMESTAMP_PATTERN),
    "boolean": "(?i:true|false)",
}

# Candidate types for schema inference, narrowest first. The fallback is string.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def split_line(line: str, separator: str = ",") -> str:
    """Split a line into unquoted, untrimmed cells. Cells with malformed quoting are left unchanged."""
    if len(separator) != 1 or separator.isalnum() or separator == '"':
        raise ValueError(f"{separator!r} cannot separate cells")
    escaped_sep = "\\" + separator
    pattern = quote_text(rf'\G("[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}]*+){escaped_sep}')
    unquote_expr = (
        """IF(c LIKE '"%"', replace(substr(c, 2, length(c) - 2), '""', '"'), c)"""
    )
    quoted_split_expr = f"transform(regexp_extract_all(concat({line}, {quote_text(separator)}), {pattern}, 1), c -> {unquote_expr})"
    return f"""IF(contains({line}, '"'), {quoted_split_expr}, split({line}, {quote_text(escaped_sep)}))"""


def _matches_type_pattern(cell: str, data_type: str) -> str:
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0], "(?s:.+)")
    return f"{cell} RLIKE " + quote_text(rf"\A{pattern}\z")


def try_cast_cell(cell: str, data_type: str) -> str:
    """Cast a cell to `data_type`, returning null if it is empty or invalid. Timestamps are parsed as UTC."""
    if data_type == "string":
        return f"IF({cell} = '', NULL, {cell})"
    cast_input = (
        f"concat(rpad({cell}, 19, ' 00:00:00'), 'Z')"
        if data_type == "timestamp"
        else cell
    )
    return f"IF({_matches_type_pattern(cell, data_type)}, try_cast({cast_input} AS {data_type}), NULL)"


def _type_mask(*data_types: str) -> int:
    return sum(1 << INFERRED_TYPES.index(data_type) for data_type in data_types)


def compatible_type_mask(cell: str) -> str:
    """Build a bitmask of the `INFERRED_TYPES` compatible with a cell. Aggregate with `bit_and` for a whole column."""
    return f"""CASE
        WHEN {cell} IS NULL THEN NULL
        WHEN {_matches_type_pattern(cell, "double")} THEN CASE
            WHEN {try_cast_cell(cell, "bigint")} IS NULL THEN {_type_mask("double")}
            WHEN try_cast({cell} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_type_mask("int", "bigint", "double")}
            ELSE {_type_mask("bigint", "double")} END
        WHEN {try_cast_cell(cell, "timestamp")} IS NOT NULL
            THEN IF(length({cell}) = 10, {_type_mask("date", "timestamp")}, {_type_mask("timestamp")})
        WHEN {_matches_type_pattern(cell, "boolean")} THEN {_type_mask("boolean")}
        ELSE 0 END"""


def narrowest_type(mask: str) -> str:
    """Select the name of the narrowest type in `mask`, falling back to string."""
    when_clauses = " ".join(
        f"WHEN {mask} & {_type_mask(name)} > 0 THEN '{name}'" for name in INFERRED_TYPES
    )
    return f"CASE {when_clauses} ELSE 'string' END"

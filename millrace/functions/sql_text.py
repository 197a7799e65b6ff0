"""Quote identifiers and string literals for use in generated SQL."""

from __future__ import annotations

from collections.abc import Iterable


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def join_quoted_names(names: Iterable[str]) -> str:
    return ", ".join(map(quote_name, names))


def quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

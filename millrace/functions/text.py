"""Column functions for text normalization and trigram extraction."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: bare
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (bare := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def _lower_and_strip_accents(text: Column) -> Column:
    """Lowercase the text and strip accents. `translate` is slow, so it is skipped for ASCII strings."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    translated = F.translate(
        lowered, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return F.when(F.octet_length(text) > F.length(text), translated).otherwise(lowered)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits. Null becomes an empty string."""
    return F.regexp_replace(_lower_and_strip_accents(text), r"[^\p{L}\p{N}]+", "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text padded with `^` and `$`. An empty string yields none."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")), F.lit("(?=(...))"), 1
        )
    )

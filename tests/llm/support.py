"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = (
    "an ba co de el fi go hu in jo ka le mi no or pa qu re si tu ul ve wo é ñ".split()
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row group amount lot slice base before document m key lengths spans block fingerprint component component_id "
    "copy size offset epoch taken target position kept n_words piece start ids host shard content page digest first "
    "_salt"
).split()


def make_prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def make_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return create_df(spark, rows, "doc_id long, text string, source string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **{name: F.lit(name) for name in CLASHING_COLUMNS},
            "a.b": F.create_map(F.lit(1), F.lit(2)),
        }
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long text, unusual characters, and duplicate rows and IDs."""
    duplicate_row = (7, make_prose(80, 1), "b")
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\n\v\f\r", "a"),
        (4, "É\u00a0İ \U0001f600 x\x00y\x1c ΟΔΟΣ e\u0301", None),
        (5, make_prose(60_000, 2), "b"),
        duplicate_row,
        duplicate_row,
        (8, make_prose(80, 1), "\U0001f600"),
        (8, make_prose(70, 3), "\uffff"),
        (None, make_prose(70, 3), "b"),
        (-3, "one", ""),
    ]


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run the SQL file `name` from `millrace.llm` on the sample documents in DuckDB and return the sorted rows."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sort_nulls_first(
            connection.sql(
                (files("millrace.llm") / f"{name}.sql").read_text()
            ).fetchall()
        )

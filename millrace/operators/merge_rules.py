"""Merge rules that reduce a DataFrame to one row per key.

Each rule is a plain aggregation, so partial aggregation runs before the shuffle and a skewed key
costs no more than any other. The result does not depend on how rows are batched, so the same rule
works for a backfill, a stream and the view over a keyed table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql_text import join_quoted_names, quote_name


@dataclass(frozen=True)
class MergeRule(ABC):
    keys: Sequence[str]

    @abstractmethod
    def _reduction(
        self, value_columns: list[str], write_order_col: str | None
    ) -> tuple[list[str], dict[str, str]]:
        """Return the SQL aggregates over `value_columns` and the expressions that select each column from them."""

    def _clauses(
        self, columns: Sequence[str], write_order_col: str | None
    ) -> tuple[list[str], list[str]]:
        columns = [name for name in columns if name != write_order_col]
        agg_exprs, projections = self._reduction(
            [name for name in columns if name not in self.keys], write_order_col
        )
        return agg_exprs, [projections.get(name, quote_name(name)) for name in columns]

    def apply(self, df: DataFrame, write_order_col: str | None = None) -> DataFrame:
        """Return one row per key. `write_order_col` holds each row's write sequence number and is dropped."""
        agg_exprs, select_exprs = self._clauses(df.columns, write_order_col)
        return (
            df.groupBy(*map(quote_name, self.keys))
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(*select_exprs)
        )

    def as_sql(
        self, relation: str, columns: Sequence[str], write_order_col: str
    ) -> str:
        """Return the SQL equivalent of `apply` for use in a view definition."""
        agg_exprs, select_exprs = self._clauses(columns, write_order_col)
        keys = join_quoted_names(self.keys)
        subquery = (
            f"SELECT {keys}, {', '.join(agg_exprs)} FROM {relation} GROUP BY {keys}"
        )
        return f"SELECT {', '.join(select_exprs)} FROM ({subquery})"


@dataclass(frozen=True)
class KeepLatest(MergeRule):
    """Keep the whole row with the greatest `sequence`; nulls sort lowest.

    An existing row is replaced only by one with a strictly greater sequence. Without a sequence, the last write wins.
    """

    sequence: Sequence[str] = ()

    def _reduction(self, value_columns, write_order_col):
        order_by = [quote_name(name) for name in self.sequence]
        if write_order_col:
            order_by.append(
                ("-" if self.sequence else "") + quote_name(write_order_col)
            )
        latest_row_expr = f"max_by(struct({join_quoted_names(value_columns)}), struct({', '.join(order_by) or '0'})) AS _winner"
        return [latest_row_expr], {
            name: f"_winner.{quote_name(name)} AS {quote_name(name)}"
            for name in value_columns
        }


@dataclass(frozen=True)
class CombineAggregates(MergeRule):
    """Merge partial aggregates. `combine` maps each non-key column to `sum`, `min` or `max`."""

    combine: Mapping[str, str]

    def _reduction(self, value_columns, write_order_col):
        return [
            f"{self.combine[name]}({quote_name(name)}) AS {quote_name(name)}"
            for name in value_columns
        ], {}


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.filter(
        " AND ".join(f"{quote_name(name)} IS NOT NULL" for name in columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `sequence` for each key, dropping rows with a null in any key column."""
    return KeepLatest(keys, sequence).apply(drop_null_rows(df, keys))

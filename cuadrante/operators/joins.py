"""Joins to small dimension tables, with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table provably has at most ``max_rows``
    rows (a ``limit(max_rows + 1)`` count, which stops early); a larger table
    is returned unhinted, so the join falls back to a shuffle join."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def enrich(df: DataFrame, dim: DataFrame, left_on: str, right_on: str | None = None,
           how: str = "inner", broadcast: bool = True,
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join ``df`` to a dimension table on exact key equality.

    ``broadcast`` asks for a broadcast hash join behind a size check; the big
    side is then never shuffled."""
    right_on = right_on or left_on
    side = bounded_broadcast(dim, max_rows) if broadcast else dim
    if left_on == right_on:
        return df.join(side, left_on, how)
    return df.join(side, df[left_on] == side[right_on], how)


def keep_top(df: DataFrame, col: str, k: int, keep_null: bool = False) -> DataFrame:
    """Rows whose ``col`` is among the k most frequent values (count
    descending, ties by value ascending).  The k-row list is broadcast as a
    left-semi join, so the big side is filtered in place."""
    from cuadrante.operators.ranking import top_k

    top = top_k(df, col, k, keep_null=keep_null).select(col)
    return df.join(F.broadcast(top), col, "left_semi")

"""Aggregate and ranking building blocks.

Every "one row per key" choice is an aggregate (``max``/``min`` over a
struct whose leading fields are the precedence), never a window over raw
rows: aggregates combine map-side, so a key holding a large share of all
rows is reduced in every task before the shuffle instead of landing whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_with_null(col: Column) -> Column:
    """Exact distinct count where a null value counts as one value."""
    return (F.count_distinct(col)
            + F.max(F.when(col.isNull(), 1).otherwise(0))).cast("bigint")


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true, as bigint (0 when none)."""
    return F.count_if(pred).cast("bigint")


def greatest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` then in ``columns``.

    Struct comparison is field by field with nulls lowest, so the remaining
    columns break any tie deterministically.
    """
    rest = [c for c in columns if c not in keys]
    fields = list(order) + [c for c in rest if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
          k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rank rows 1, 2, ... within ``partition`` by ``order``; keep rank <= k.

    Used on aggregated rows (one per species or name), so each partition is
    small; Spark plans a WindowGroupLimit below the window for the cut.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked

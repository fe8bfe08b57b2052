"""The first rows of every group, also of groups that hold most of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchpost.llm.storage import unused_name

PARTS = 64


def first_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], count: int, rank_col: str,
               parts: int = PARTS) -> DataFrame:
    """The first ``count`` rows of each group in ``order``, numbered from 1 in ``rank_col``.

    Groups are dealt out in parts first, each of which keeps its own first rows.
    """
    part = unused_name(df, "part")
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(parts)))
    for keys in ([*group, part], group):
        number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        dealt = dealt.withColumn(rank_col, number).where(F.col(rank_col) <= count)
    return dealt.drop(part)

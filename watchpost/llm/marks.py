"""Bit tables over 64-bit hashes: a filter of fixed size for sets of any size.

A marked hash is always found; others are found too as the table fills up, so
results must not depend on what the filter lets through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 26


def mark_table(hashes: DataFrame) -> np.ndarray:
    """8 MB with a bit set for the upper bits of every hash in the only column."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - TABLE_BITS)
    words = (hashes.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def marked(table: np.ndarray, hashes: Column) -> Column:
    """Whether the table marks the hash of a row."""
    @F.pandas_udf("boolean")
    def look_up(values: pd.Series) -> pd.Series:
        return pd.Series(is_marked(table, values.to_numpy(np.int64).view(np.uint64)))

    return look_up(hashes)

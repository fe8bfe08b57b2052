"""Packing documents into training sequences of a fixed number of tokens.

Documents that are too long are cut into whole sequences, with the rest in
front. The rests and the shorter documents are placed by the sum-of-squares
rule: each goes where the squared counts of open sequences per remaining gap
add up to least, which keeps gaps of all sizes at hand. A new sequence is opened
only where none has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.llm.storage import stored
from watchpost.llm.tokens import token_ids

CAPACITY = 2048
# Documents placed together in one task, by their lengths alone.
GROUP_DOCUMENTS = 100_000


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, longest first, and the number of sequences."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_counts = np.zeros(capacity + 1, np.int64)  # by gap
    open_ids: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = lengths[i]
        gaps = open_counts[size:]
        # A move from gap g to g - size adds 2 * (count there - count here) + 2; a full one is closed.
        change = 2 * (open_counts[:capacity + 1 - size] - gaps) + 2
        change[0] = 1 - 2 * gaps[0]
        change[gaps == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if gaps[best]:
            gap = size + best
            sequences[i] = open_ids[gap].pop()
            open_counts[gap] -= 1
        else:
            gap, sequences[i], used = capacity, used, used + 1
        offsets[i] = capacity - gap
        if gap > size:
            open_ids[gap - size].append(sequences[i])
            open_counts[gap - size] += 1
    return sequences, offsets, used


def _placer(capacity: int):
    """Place the first pieces of a partition's documents; later pieces get sequences of their own."""
    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # In a fixed order, so that a task that runs again gives every document its old place.
        rows = pd.concat([*parts]).sort_values("row_key", ignore_index=True)
        if rows.empty:
            return
        n = rows["n"].to_numpy(np.int64)
        full = (n - 1) // capacity
        sequences, offsets, used = place_pieces(n - full * capacity, capacity)
        base = np.int64(rows["task"].iloc[0]) << 33
        yield pd.DataFrame({"row_key": rows["row_key"], "sequence": base + sequences, "offset": offsets,
                            "next_sequence": base + used + np.cumsum(full) - full})

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   payload: Column | None = None, group_documents: int = GROUP_DOCUMENTS,
                   keep_words: bool = True) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, payload, sequence_id, offset``. The
    payload is an expression over ``ids``, the piece's token ids as unsigned
    32-bit integers, and the ids themselves unless given. A null text is empty
    and has only the end id; rows that repeat an id are documents of their own.
    Groups of documents are packed independently, which leaves at most a few
    unfilled sequences in each.
    """
    tokens = stored(docs.select(F.col(id_col).alias("id"),
                                token_ids(F.col(text_col), tokenizer_path, end_id, keep_words=keep_words).alias("ids"))
                    .withColumn("n", (F.length("ids") / 4).cast("long"))
                    .withColumn("row_key", F.monotonically_increasing_id()))
    groups = max(1, -(-tokens.count() // group_documents))
    places = (tokens.select("row_key", "n").repartition(groups, "row_key")
              .withColumn("task", F.spark_partition_id())
              .mapInPandas(_placer(capacity), "row_key long, sequence long, offset long, next_sequence long"))
    first = F.col("n") - F.floor((F.col("n") - 1) / capacity) * capacity
    count = F.floor((F.col("n") - 1) / capacity).cast("int")
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(
        F.col("first") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long")
    pieces = (tokens.withColumn("first", first)
              .withColumn("piece", F.explode(F.sequence(F.lit(0), count)))
              .withColumn("start", start).withColumn("length", length)
              .withColumn("ids", F.expr("substring(ids, int(4 * start + 1), int(4 * length))"))
              .withColumn("payload", F.col("ids") if payload is None else payload)
              .select("row_key", "id", "piece", "start", "length", "payload"))
    whole = F.col("piece") > 0
    return pieces.join(places, "row_key").select(
        F.col("id").alias(id_col), "piece", "start", "length", "payload",
        F.when(whole, F.col("next_sequence") + F.col("piece") - 1).otherwise(F.col("sequence")).alias("sequence_id"),
        F.when(whole, F.lit(0)).otherwise(F.col("offset")).cast("long").alias("offset"))

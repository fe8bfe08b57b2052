"""Token files: ids of a corpus under one canonical Huffman code.

The code comes from the ids' counts over the whole corpus and no codeword is
longer than a set number of bits, so that one table lookup decodes a symbol.
Blocks hold whole documents, decode without one another, and note a bit offset
every few ids, from which many stretches are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BITS = 20
BLOCK_IDS = 1 << 16
CHECKPOINT_IDS = 128

BLOCKS = ("part int, block int, doc_ids array<long>, sizes array<long>, start long, n_ids long, "
          "bit_offsets array<long>, payload binary")


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of an optimal prefix code whose words have ``max_bits`` at most (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols don't fit codewords of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, levels = leaves, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        even = len(merged) // 2 * 2
        together = np.concatenate([leaves, merged[0:even:2] + merged[1:even:2]])
        place = np.argsort(together, kind="stable")
        merged = together[place]
        levels.append(place < n)
    sorted_lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        sorted_lengths[:chosen] += 1
        take = 2 * (take - chosen)
    lengths = np.empty(n, np.int64)
    lengths[order] = sorted_lengths
    return lengths


class Code:
    """Canonical code: symbols by length, then by number; codewords count upwards."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols, self.lengths = symbols[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        self.spans = 1 << (self.bits - self.lengths)
        self.words = (np.cumsum(self.spans) - self.spans) >> (self.bits - self.lengths)

    def encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Codeword and length by symbol."""
        size = int(self.symbols.max(initial=0)) + 1
        words, lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        words[self.symbols], lengths[self.symbols] = self.words, self.lengths
        return words, lengths

    def decoding_table(self) -> np.ndarray:
        """32 * symbol + length by the next ``bits`` bits."""
        table = np.ones(1 << self.bits, np.uint64)
        used = np.repeat(self.symbols << 5 | self.lengths, self.spans)
        table[:len(used)] = used
        return table if table.max() >> np.uint64(32) else table.astype(np.uint32)


def encode_ids(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Bits of the codewords in a row, and the bit offset of every id."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    offsets = ends - sizes
    out = np.zeros(int(ends[-1] if len(ids) else 0) // 32 + 2, np.uint64)
    if len(ids):
        cell = offsets >> 5
        value = words[ids] << (64 - (offsets & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        out[cell[first]] += np.add.reduceat(value >> np.uint64(32), first)
        out[cell[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), offsets


def decode_blocks(payloads: list[bytes], bit_offsets: list[np.ndarray], n_ids: list[int],
                  table: np.ndarray, bits: int) -> list[np.ndarray]:
    """Ids of several blocks; all stretches between noted bit offsets advance together."""
    base = np.cumsum([0, *map(len, payloads)])[:-1] * 8
    raw = np.frombuffer(b"".join([*payloads, b"\0" * 4]), np.uint8).astype(np.uint32)
    ahead = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    at = np.concatenate([np.asarray(o, np.int64) + b for o, b in zip(bit_offsets, base)])
    out = np.empty((CHECKPOINT_IDS, len(at)), "<u4")
    last, mask = 8 * len(ahead) - 1, (1 << bits) - 1
    for step in range(CHECKPOINT_IDS):
        look = (ahead[at >> 3] >> (32 - bits - (at & 7)).astype(np.uint32)) & np.uint32(mask)
        entry = table[look]
        out[step] = entry >> 5
        at = np.minimum(at + (entry & 31).astype(np.int64), last)
    cuts = np.cumsum([len(o) for o in bit_offsets])[:-1]
    return [rows.ravel()[:n] for rows, n in zip(np.split(out.T, cuts), n_ids)]


def _whole_id(name: str) -> list[Column]:
    """An id and whether it is known; pandas would turn a column with nulls into floats, which alter large ids."""
    return [F.coalesce(name, F.lit(0)).alias(name), F.col(name).isNotNull().alias("known")]


def _counter(id_type: str):
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for rows in parts:
            for at in range(0, len(rows), 500):
                counts = np.bincount(np.frombuffer(b"".join(rows["ids"].iloc[at:at + 500]), id_type))
                if len(counts) > len(total):
                    total, counts = counts, total
                total[:len(counts)] += counts
        used = np.flatnonzero(total)
        yield pd.DataFrame({"symbol": used, "n": total[used]})

    return count


def _encoder(code: Code, id_type: str):
    """Blocks of a partition's documents, in the order they come."""
    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, lengths = code.encoding_tables()
        doc_ids, texts, held, start, number, task = [], [], 0, 0, 0, 0
        width = np.dtype(id_type).itemsize

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), id_type)
            payload, offsets = encode_ids(ids, words, lengths)
            return pd.DataFrame([(task, number, doc_ids, [len(t) // width for t in texts], start, len(ids),
                                  offsets[::CHECKPOINT_IDS].tolist(), payload)],
                                columns=["part", "block", "doc_ids", "sizes", "start", "n_ids",
                                         "bit_offsets", "payload"])

        for rows in parts:
            for task, doc_id, known, ids in zip(rows["part"], rows["id"], rows["known"], rows["ids"]):
                doc_ids.append(int(doc_id) if known else None)
                texts.append(ids)
                held += len(ids) // width
                if held >= BLOCK_IDS:
                    yield block()
                    doc_ids, texts, held, start, number = [], [], 0, start + held, number + 1
        if texts:
            yield block()

    return encode


def write_token_file(tokens: DataFrame, path: str, max_bits: int = MAX_BITS, id_type: str = "<u4") -> None:
    """Write documents (``id`` long, ``ids`` binary of ``id_type``) in ascending id order.

    The folder gets three Parquet tables: ``code`` with a codeword length for
    each id in use, ``blocks``, and ``parts`` with the ids before each part.
    Documents without an id come first.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInPandas(_counter(id_type), "symbol long, n long") \
        .groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()  # a row for each id of the vocabulary
    symbols = counts["symbol"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), max_bits)
    table = pd.DataFrame({"symbol": symbols, "length": lengths})
    spark.createDataFrame(table, "symbol long, length long").coalesce(1).write.parquet(f"{path}/code")
    ordered = (tokens.select("id", "ids").repartitionByRange("id").sortWithinPartitions("id")
               .select(*_whole_id("id"), "ids", F.spark_partition_id().alias("part")))
    ordered.mapInPandas(_encoder(Code(symbols, lengths), id_type), BLOCKS).write.parquet(f"{path}/blocks")
    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part") \
        .agg(F.sum("n_ids")).orderBy("part").collect()  # a row for each task that wrote
    before = accumulate((n for _, n in sizes), initial=0)
    spark.createDataFrame([(part, b) for (part, _), b in zip(sizes, before)], "part int, before long") \
        .coalesce(1).write.parquet(f"{path}/parts")


def _decoder(code: Code):
    def decode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = code.decoding_table()
        for rows in parts:
            for at in range(0, len(rows), 16):
                some = rows.iloc[at:at + 16]
                blocks = decode_blocks(list(some["payload"]), list(some["bit_offsets"]), list(some["n_ids"]),
                                       table, code.bits)
                for ids, doc_ids, known, sizes, start in zip(blocks, some["doc_ids"], some["known"], some["sizes"], some["start"]):
                    ends = np.cumsum(sizes)
                    yield pd.DataFrame({
                        "id": pd.arrays.IntegerArray(np.array(doc_ids, np.int64), ~np.array(known, bool)),
                        "start": start + ends - sizes, "n_ids": sizes,
                        "ids": [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]})

    return decode


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``id, start, n_ids, ids``; ``start`` counts the ids before it."""
    table = spark.read.schema("symbol long, length long").parquet(f"{path}/code").toPandas()
    code = Code(table["symbol"].to_numpy(np.int64), table["length"].to_numpy(np.int64))
    before = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks") \
        .join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    doc_ids = F.transform("doc_ids", lambda d: F.coalesce(d, F.lit(0))).alias("doc_ids")
    known = F.transform("doc_ids", lambda d: d.isNotNull()).alias("known")
    return blocks.select(doc_ids, known, "sizes", "start", "n_ids", "bit_offsets", "payload") \
        .mapInPandas(_decoder(code), "id long, start long, n_ids long, ids binary")

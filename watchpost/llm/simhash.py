"""SimHash near-duplicates: fingerprints that differ in few bits are linked.

Fingerprints are cut into blocks. If two differ in at most ``max_distance`` bits,
they agree in all but that many blocks, so each is sent to one group for every
choice of the remaining blocks, and distances are measured within groups only.

Tables of fingerprints are small beside the texts, but grow with them. All joins
are therefore told to shuffle (``merge``), or the driver would broadcast a side
whose size Spark underestimates.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.llm.components import connected_components
from watchpost.llm.marks import mark_table, marked
from watchpost.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Fingerprints compared in one group; the members of larger ones are dealt out in pairs of parts.
GROUP_SIZE = 4096


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it.

    Words are separated by ASCII white space and compared in lower case (A to Z
    only). Fewer words than a shingle's are one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, total, step = np.zeros(64, np.int64), max(1, len(words) - size + 1), 1 << 16
    for at in range(0, total, step):
        part = words[at:at + step + size - 1]
        shingles = zip(*(part[k:] for k in range(size))) if len(part) >= size else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, out_col: str, text_col: str = "text",
                     size: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, size) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn(out_col, prints(F.col(text_col)))


def block_masks(max_distance: int, count: int) -> list[int]:
    """Masks that keep enough blocks to spread ``count`` fingerprints thinly.

    More blocks than ``max_distance + 1`` give more and longer keys; the links
    found are the same for every number of blocks.
    """
    blocks = max_distance + 2
    while (blocks - max_distance) * 64 // blocks < np.log2(max(count, 1)) + 6 and blocks < 12:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    return [sum(kept) for kept in itertools.combinations(parts, blocks - max_distance)]


def link_group(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the values of a group as their close pairs do, one per value at most."""
    links, rest = [], values
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        queue = [seed]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= max_distance
            if near.any():
                queue.extend(rest[near])
                links.extend((seed, x) for x in rest[near])
                rest = rest[~near]
    return links


def _linker(max_distance: int):
    """Links within runs of rows with equal keys; rows come sorted by key."""
    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            keys = rows[["choice", "key", "part"]].to_numpy(np.int64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(rows))
            values = rows["fp"].to_numpy(np.int64).view(np.uint64)
            links = [x for a, b in zip(starts, ends) if b - a > 1
                     for x in link_group(values[a:b], max_distance)]
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

        held = None
        for rows in parts:
            if rows.empty:
                continue
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = (rows[["choice", "key", "part"]] == rows[["choice", "key", "part"]].iloc[-1]).all(axis=1)
            held = rows[last]
            yield linked(rows[~last])
        if held is not None:
            yield linked(held)

    return link


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      group_size: int = GROUP_SIZE) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``): ``a, b``.

    The links connect the same fingerprints as all close pairs would, but grow
    only with the number of fingerprints. A group beyond ``group_size`` is split
    into parts by hash, and every two parts meet in a task of their own.
    """
    masks = block_masks(max_distance, prints.count())
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m - (m >> 63 << 64)).cast("long").alias("mask"))
                        for i, m in enumerate(masks)])
    keyed = (prints.select("fp", F.explode(choices).alias("c"))
             .select("fp", "c.choice", F.col("fp").bitwiseAND(F.col("c.mask")).alias("key")))
    sizes = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(2 * F.col("n") / group_size).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: (
        F.least(o, F.col("own")) * F.col("parts") + F.greatest(o, F.col("own"))))
    dealt = (keyed.join(sizes.select("choice", "key", parts.alias("parts")).hint("merge"), ["choice", "key"])
             .withColumn("own", own)
             .select("fp", "choice", "key", F.explode(others).alias("part")))
    columns = ["choice", "key", "part"]
    return (dealt.repartition(*columns).sortWithinPartitions(*columns, "fp")
            .mapInPandas(_linker(max_distance), "a long, b long").distinct())


def _grouped(prints: DataFrame, max_distance: int) -> DataFrame:
    """Group of every distinct fingerprint, with the smallest id and, for that id, fingerprint."""
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("id")))
    groups = connected_components(link_fingerprints(distinct, max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    first = F.min_by(F.struct("id", "fp"), F.struct(F.col("id").isNull(), "id", "fp"))
    return named.join(named.groupBy("component").agg(first.alias("first")).hint("merge"), "component") \
        .select("fp", "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    A group holds all documents that links can reach from one another; its
    number is the smallest id in it, or null if none has an id. Null and empty
    texts have fingerprint zero and are linked like any other.
    """
    prints = stored(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                     "fp", "text", size).select("id", "fp"))
    return prints.join(_grouped(prints, max_distance).hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of `near_duplicates`, with all its columns: the smallest id.

    Where rows repeat that id, or no row of a group has one, one of them stays.
    Rows alone in their group are passed on as they are read; only the texts of
    the others are sent between tasks.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id_key"),
                       F.xxhash64(text_col).alias("text_key"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    prints = stored(with_fingerprint(texts, "fp", "text", size).select("id", "text_key", "fp"))
    placed = prints.join(_grouped(prints, max_distance).select("fp", F.col("first.fp").alias("group")).hint("merge"), "fp")
    first = F.min_by(F.struct("id", "text_key"), F.struct(F.col("id").isNull(), "id", "text_key"))
    groups = stored(placed.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), first.alias("first")))
    shared = mark_table(placed.join(groups.where("rows > 1").select("group").hint("merge"), "group").select("text_key"))
    is_shared = marked(shared, F.col("text_key"))
    keys = ["id_key", "text_key"]
    staying = groups.select(F.coalesce(F.col("first.id").cast("string"), F.lit("")).alias("id_key"), "first.text_key")
    chosen = rows.where(is_shared).join(staying.hint("merge"), keys, "left_semi").dropDuplicates(keys)
    return rows.where(~is_shared).union(chosen.select(*rows.columns)).select("row.*")

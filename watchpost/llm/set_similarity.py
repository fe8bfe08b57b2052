"""Documents that share most of their word sequences: a partition-based Jaccard join.

Every document becomes the set of its shingles. Similar sets differ in few
elements. When elements are dealt to more parts than that, at least one part holds
the same elements in both sets, and its content serves as a key to look them up.
Unlike sets hardly ever agree in a whole part, however common single elements are,
so the work grows with the documents and their similar pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from watchpost.llm.components import connected_components
from watchpost.llm.grams import WordNumbers, window_hashes
from watchpost.llm.marks import mark_table, marked
from watchpost.llm.storage import NO_ID, stored

SHINGLE_WORDS = 5
PERCENT = 80

# Words whose hashes a task remembers, about 40 MB.
KNOWN_WORDS = 200_000
# Keys that leave a task together.
BLOCK_KEYS = 1_000_000
# Parts beyond those needed, in percent: with more to choose from, sets are found by fuller parts.
SPARE_PARTS = 35
# Bytes of a small set's bitmap; those of larger sets are longer.
BITMAP_BYTES = 64
# Bytes of a second bitmap of larger sets, which fill the first one so much that all of them look alike.
WIDE_BYTES = 512
# Turns in which sets are compared within blocks of close ones, before all sets of different groups are compared.
TURNS = 2
# Most sets of a block.
BLOCK_SETS = 64

_FIRST, _SECOND = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9FB21C651E98DF25)
PROFILE = ("id long, text_key long, n long, digest binary, bitmap binary, folded array<long>, wide array<long>, "
           "signs array<long>")
COLUMNS = [column.split()[0] for column in PROFILE.split(", ")]


def shingle_set(text: str | None, size: int, words: WordNumbers) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; all words if there are fewer."""
    found = words.hashes(words.numbers((text or "").encode().lower().split()))
    return np.unique(window_hashes(found, min(size, max(1, len(found)))))


def least_shared(n: int, percent: int) -> int:
    """Elements that a set of ``n`` shares with any similar one, at least."""
    return -(-percent * n // 100)


def _digest(elements: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(elements.tobytes())


def _parities(elements: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap whose bits tell whether an odd number of elements falls on them."""
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _bitmap(elements: np.ndarray) -> bytes:
    """Parities in at least two bits per element."""
    bits = 8 * BITMAP_BYTES
    while bits < 2 * len(elements):
        bits *= 2
    return _parities(elements, bits).tobytes()


def _wide(elements: np.ndarray) -> np.ndarray | None:
    """The second bitmap of a set that needs more than the shortest one, as integers."""
    return _parities(elements, 8 * WIDE_BYTES).view(np.int64) if 2 * len(elements) > 8 * BITMAP_BYTES else None


def _folded(bitmap: bytes) -> np.ndarray:
    """A bitmap in the length of a small set's, as integers."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.int64).reshape(-1, BITMAP_BYTES // 8))


def differing_bits(x: bytes, y: bytes) -> int:
    """Bits in which two bitmaps differ, the longer one folded: no more than the elements in one set only."""
    x, y = (np.frombuffer(b, np.uint8) for b in (x, y))
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(b.reshape(-1, size)) for b in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _sets(parts: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    words = WordNumbers()
    for rows in parts:
        for doc, key, text in zip(rows["id"], rows["text_key"], rows["text"]):
            if len(words) > KNOWN_WORDS:
                words = WordNumbers()
            yield doc, key, shingle_set(text, size, words)


def most_apart(n: int, m: int, percent: int) -> int:
    """Elements that are in one only of two similar sets of ``n`` and ``m`` elements, at most."""
    return (100 - percent) * (n + m) // (100 + percent)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * _FIRST
    return (x ^ x >> np.uint64(32)) * _SECOND


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, of which any two similar but different sets share one.

    Sizes are divided into classes at the powers of two. A pair is found in the
    class of its smaller set, so a set has keys in every class from that of its
    smallest similar set to its own. Elements are dealt to the class's parts. If
    two sets can differ in ``d`` parts, all others are equal, and the fullest of
    these is among the ``d + 1`` fullest parts of both: only those become keys.
    """
    n, keys = len(elements), [np.zeros(0, np.uint64)]
    own, mixed = n.bit_length(), _mixed(elements)
    for size_class in range(least_shared(n, percent).bit_length(), own + 1):
        top = (1 << size_class) - 1
        differing = most_apart(n, 100 * n // percent if size_class == own else top, percent)
        if differing:
            parts = (most_apart(top, 100 * top // percent, percent) + 1) * (100 + SPARE_PARTS) // 100
            part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            content = np.zeros(parts, np.uint64)
            np.add.at(content, part, mixed)
            content = _mixed(content + np.arange(size_class << 32, (size_class << 32) + parts, dtype=np.uint64) * _FIRST)
            fullest = np.lexsort((content, np.bincount(part, minlength=parts)))[-differing - 1:]
            keys.append(content[fullest])
    return np.concatenate(keys)


def _profiler(size: int, percent: int):
    """One row per document; equal sets of a task have keys once."""
    def profile(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, rows, held = set(), [], 0
        for doc, key, elements in _sets(parts, size):
            digest, bitmap, signs = _digest(elements) if len(elements) else None, _bitmap(elements), None
            if digest and digest not in done:
                done.add(digest)
                signs = signatures(elements, percent).view(np.int64)
                held += len(signs)
            rows.append((doc, key, len(elements), digest, bitmap, _folded(bitmap), _wide(elements), signs))
            held += len(bitmap) // 8 + 20
            if held > BLOCK_KEYS:
                yield pd.DataFrame(rows, dtype=object, columns=COLUMNS)
                rows, held = [], 0
        yield pd.DataFrame(rows, dtype=object, columns=COLUMNS)

    return profile


def pair_limit(lists: DataFrame) -> int:
    """Sets of a list that are compared with each other in a turn: all of them in nearly all lists."""
    [[length]] = lists.groupBy("sign").count().agg(F.percentile_approx("count", 0.99)).collect()
    return min(length or 1, BLOCK_SETS)


def _lister(size: int):
    def elements(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            sets = [s for _, _, s in _sets(iter([rows]), size)]
            yield pd.DataFrame({"digest": [_digest(s) for s in sets], "elements": [s.view(np.int64) for s in sets]})

    return elements


def _alike(percent: int, differing: Column) -> Column:
    """Whether sets of ``x.n`` and ``y.n`` elements can be similar if ``differing`` are in one of them only."""
    return (100 + percent) * differing <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


@F.pandas_udf(LongType())
def _differing_longs(x: pd.Series, y: pd.Series) -> pd.Series:
    """Differing bits of arrays of integers; none where one is missing."""
    both = (x.notna() & y.notna()).to_numpy()
    bits = np.zeros(len(x), np.int64)
    if both.any():
        bits[both] = np.bitwise_count(np.stack(x[both].to_numpy()) ^ np.stack(y[both].to_numpy())).sum(axis=1)
    return pd.Series(bits)


def _close(x: Column, y: Column, percent: int, bitmap: str = "folded", size: int = BITMAP_BYTES) -> Column:
    """Whether the folded, or other, bitmaps of two sets, given as structs, allow them to be similar.

    Long bitmaps are compared in batches: written out word by word, their
    comparison would be too long for the JVM to compile.
    """
    if size > BITMAP_BYTES:
        differing = _differing_longs(x[bitmap], y[bitmap])
    else:
        differing = sum((F.bit_count(x[bitmap][i].bitwiseXOR(y[bitmap][i])) for i in range(size // 8)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (x["n"] + y["n"])


@F.pandas_udf(LongType())
def _differing_bits(x: pd.Series, y: pd.Series) -> pd.Series:
    return pd.Series([differing_bits(*pair) for pair in zip(x, y)], dtype="int64")


def _plausible(pairs: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` that bitmaps don't rule out, and how many bits differ."""
    known = pairs.distinct().join(info.toDF("a", "x"), "a").join(info.toDF("b", "y"), "b")
    return (known.withColumn("differing", _differing_bits("x.bitmap", "y.bitmap"))
            .where(_alike(percent, F.col("differing"))).select("a", "b", "differing"))


def _similar(pairs: DataFrame, texts: DataFrame, profile: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of digests whose sets are similar, by all their elements."""
    pairs = stored(pairs)
    asked = profile.join(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "digest", "left_semi")
    table = mark_table(asked.groupBy("digest").agg(F.min("text_key").alias("text_key")).select("text_key"))
    sets = stored(texts.where(marked(table, F.col("text_key")))
                  .mapInPandas(_lister(size), "digest binary, elements array<long>").dropDuplicates(["digest"]))
    shared = F.size(F.array_intersect("x", "y"))
    return stored(pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a")
                  .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _apart(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the lists whose sets are not all in one group yet, with the group of each set."""
    groups = connected_components(links).toDF("digest", "group")
    listed = Window.partitionBy("sign")
    return stored(lists.join(groups, "digest", "left").withColumn("group", F.coalesce("group", "digest"))
                  .withColumn("mixed", F.min("group").over(listed) != F.max("group").over(listed))
                  .where("mixed").drop("mixed"))


def _links(lists: DataFrame, profile: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the same sets as all similar pairs would.

    In each of a few turns, lists are ordered by another part of the bitmaps, which
    brings close sets together, and cut into blocks. Every set is then compared with
    the closest one that its blocks hold. Only sets of a list that are still in
    different groups after that are all compared, so a group of copies never forms its pairs.
    """
    asked = lists.select("digest").distinct()
    info = stored(profile.join(asked, "digest", "left_semi").groupBy("digest")
                  .agg(F.first(F.struct("n", "bitmap", "folded", "wide")).alias("info")))
    info, wide = info.select("digest", F.struct("info.n", "info.bitmap").alias("info")), info.select(
        "digest", F.struct("info.n", "info.folded", "info.wide").alias("info"))
    links, apart, limit = None, lists.withColumn("group", F.col("digest")), max(2, pair_limit(lists))
    for turn in range(TURNS + 1):
        ordered = Window.partitionBy("sign").orderBy(F.col("info.folded")[turn], "digest")
        block = F.floor((F.row_number().over(ordered) - 1) / limit) if turn < TURNS else F.lit(0)
        rows = apart.join(wide, "digest").select("sign", block.alias("block"), "digest", "group", "info")
        x, y = rows.toDF("sign", "block", "a", "group_a", "x"), rows.toDF("sign", "block", "b", "group_b", "y")
        # The join itself passes on only pairs whose bitmaps are close. Without the wide ones, most pairs of long
        # texts would leave it, and their number grows with the square of a list.
        pairs = x.join(y, ["sign", "block"]).where(
            (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & _close(F.col("x"), F.col("y"), percent)
            & _close(F.col("x"), F.col("y"), percent, "wide", WIDE_BYTES))
        near = _plausible(pairs.select("a", "b"), info, percent)
        if turn < TURNS:
            near = near.groupBy("b").agg(F.min_by("a", F.struct("differing", "a")).alias("a"))
        found = _similar(near.select("a", "b"), texts, profile, size, percent)
        links = found if links is None else links.union(found)
        if turn < TURNS:
            apart = _apart(lists, links)
    return links


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Set size and group of every document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``size``-word sequences share at
    least ``percent`` of their union. A group holds all that links can reach; its
    number is the smallest id in it. Words are separated by ASCII white space and
    compared in lower case (A to Z); all words are one sequence where there are
    fewer. Documents without words are linked with nothing. A group without any
    id has none. Equal sets are joined once, whatever the number of copies.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    profile = stored(texts.mapInPandas(_profiler(size, percent), PROFILE))
    listed = Window.partitionBy("sign")
    # Most keys belong to one set, so they are left out first. Close copies share many keys: lists with the
    # same sets become one, named by what they hold.
    lists = stored(profile.select("digest", F.explode("signs").alias("sign")).repartition("sign")
                   .withColumn("mixed", F.min("digest").over(listed) != F.max("digest").over(listed)).where("mixed")
                   .dropDuplicates(["sign", "digest"])
                   .withColumn("held", F.bit_xor(F.xxhash64("digest")).over(listed))
                   .select(F.col("held").alias("sign"), "digest").distinct())
    groups = connected_components(_links(lists, profile, texts, size, percent)).toDF("digest", "group")
    placed = (profile.select("id", "n", "digest").join(groups, "digest", "left")
              .withColumn("group", F.coalesce("group", "digest")))
    first = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("first"))
    return placed.join(first, "group", "left").select(
        F.nullif("id", F.lit(NO_ID)).alias(id_col), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("first", "id"), F.lit(NO_ID)).alias("component_id"))

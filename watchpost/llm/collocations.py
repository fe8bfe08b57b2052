"""Phrase mining: frequent word sequences that occur together more than their parts suggest.

Word sequences are counted by 64-bit rolling fingerprints. Each carries a check
made in another way, which tells colliding sequences apart, and a pointer to a
document that holds it. Only sequences that reach the minimum count are looked
up there and turned back into text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from watchpost.llm.grams import WordNumbers, window_hashes
from watchpost.llm.marks import is_marked, mark_table, marked
from watchpost.llm.ranking import first_rows
from watchpost.llm.storage import stored

MAX_WORDS = 3
MIN_COUNT = 10
# Percent of a phrase's occurrences inside a longer candidate from which on only the longer one stays.
COVERED = 50
SCALE = 1_000_000

# Words counted together in a task, about 300 MB.
BLOCK_WORDS = 3_000_000

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_UPPER + _ENDS + b"\t", _LOWER + b"\n" * len(_ENDS) + b" ")
# Stands between pieces; no UTF-8 text holds this byte.
_BREAK = b"\xff"
_ODD, _HALF = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)

# ``place`` holds the check in its upper and the pointer, half of the document's key, in its lower half.
COUNTED = "fp long, place long, n long, size int"


def words_and_breaks(text: str | None) -> list[bytes]:
    """Words in lower case (A to Z), with a mark wherever punctuation or a line ends a piece."""
    return (text or "").encode().translate(_FOLD).replace(b"\n", b" \xff ").split()


class _Block:
    """Words of several documents, each given by word numbers, language and key, in a row with breaks between."""

    def __init__(self, vocabulary: WordNumbers, docs: list[tuple[np.ndarray, int, int]]):
        docs = sorted(docs, key=lambda doc: doc[2])  # so that the first place of a sequence has the lowest key
        self.numbers = np.concatenate([np.append(numbers, np.int32(0)) for numbers, _, _ in docs])
        self.values = vocabulary.hashes(self.numbers)
        self.doc = np.repeat(np.arange(len(docs), dtype=np.int32), [len(numbers) + 1 for numbers, _, _ in docs])
        self.langs, self.keys = (np.array([doc[i] for doc in docs], np.uint64) for i in (1, 2))
        self.breaks = np.concatenate(([0], np.cumsum(self.numbers == 0, dtype=np.int32)))

    def fingerprints(self, size: int) -> np.ndarray:
        hashes = window_hashes(self.values, size)
        return (hashes + self.langs[self.doc[:len(hashes)]]) * _ODD

    def checks(self, places: np.ndarray, size: int) -> np.ndarray:
        """32 bits of the words from each place on, in the upper half of a number."""
        total = self.langs[self.doc[places]]
        for k in range(size):
            total = (total ^ self.values[places + k] >> _HALF ^ self.values[places + k]) * _ODD
        return total >> _HALF << _HALF

    def places(self, size: int) -> np.ndarray:
        """Where ``size`` words follow each other without a break; no words do so once per language."""
        if not size:
            return np.unique(self.langs[self.doc], return_index=True)[1]
        return np.flatnonzero(self.breaks[size:] == self.breaks[:max(0, len(self.breaks) - size)])

    def counts(self, size: int, shorter: np.ndarray | None) -> pd.DataFrame:
        """Sequences of ``size`` words, each with its count and a document.

        Where ``shorter`` is given, both sequences of one word less must be marked in it.
        """
        places = self.places(size)
        if shorter is not None:
            known = is_marked(shorter, self.fingerprints(size - 1))
            places = places[known[places] & known[places + 1]]
        prints = self.fingerprints(size)[places]
        _, first, group, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        same = self.langs[self.doc[places]] == self.langs[self.doc[places[first]]][group]
        for k in range(size):
            same &= self.numbers[places + k] == self.numbers[places[first] + k][group]
        if not same.all():  # other sequences with the same fingerprint are passed on one by one
            count = np.bincount(group[same], minlength=len(first))
            first, count = np.append(first, np.flatnonzero(~same)), np.append(count, np.ones((~same).sum(), np.int64))
        return self._rows(places[first], prints[first], size, count)

    def totals(self) -> pd.DataFrame:
        """The empty sequence, which occurs once per word, in every language."""
        places = self.places(0)
        langs = self.langs[self.doc]
        count = [((langs == lang) & (self.numbers != 0)).sum() for lang in langs[places]]
        return self._rows(places, langs[places] * _ODD, 0, np.array(count))

    def _rows(self, places: np.ndarray, prints: np.ndarray, size: int, count: np.ndarray) -> pd.DataFrame:
        place = self.checks(places, size) | self.keys[self.doc[places]] >> _HALF
        return pd.DataFrame({"fp": prints.view(np.int64), "place": place.view(np.int64), "n": count, "size": size})


def _lang_hash(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang)


def _counter(sizes: list[int], shorter: np.ndarray | None, block_words: int):
    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[_Block]:
        vocabulary, docs, held = WordNumbers((_BREAK,)), [], 0
        for rows in parts:
            for text, lang, key in zip(rows["text"], rows["lang"], rows["doc"].to_numpy(np.int64).view(np.uint64)):
                numbers = vocabulary.numbers(words_and_breaks(text))
                docs.append((numbers, _lang_hash(lang), key))
                held += len(numbers) + 1
                if held >= block_words:
                    yield _Block(vocabulary, docs)
                    vocabulary, docs, held = WordNumbers((_BREAK,)), [], 0
        if docs:
            yield _Block(vocabulary, docs)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(parts):
            if shorter is None:
                yield block.totals()
            for size in sizes:
                yield block.counts(size, shorter)

    return count


@F.pandas_udf(ArrayType(StringType()))
def _phrases(lang: pd.Series, text: pd.Series, prints: pd.Series, places: pd.Series, sizes: pd.Series) -> pd.Series:
    """The sequences of a document that have the given fingerprints and checks; null where it has none."""
    def phrases(lang: str, text: str, prints: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> list[str | None]:
        vocabulary, words = WordNumbers((_BREAK,)), words_and_breaks(text)
        block = _Block(vocabulary, [(vocabulary.numbers(words), _lang_hash(lang), 0)])
        wanted = prints.view(np.uint64) ^ places.view(np.uint64) >> _HALF
        found = np.full(len(prints), None, object)
        for size in np.unique(sizes):
            at = block.places(size)
            own = (block.fingerprints(size)[at] if size else block.langs * _ODD) ^ block.checks(at, size) >> _HALF
            order = np.argsort(own)
            asked = np.flatnonzero(sizes == size)
            nearest = order[np.minimum(np.searchsorted(own, wanted[asked], sorter=order), len(own) - 1)] if len(own) else []
            for i, j in zip(asked, nearest):
                if own[j] == wanted[i]:
                    found[i] = b" ".join(words[at[j]:at[j] + size]).decode()
        return found.tolist()

    return pd.Series([phrases(*row) for row in zip(lang, text, prints, places, sizes)], dtype=object)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                     min_count: int = MIN_COUNT, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Word sequences with at least ``min_count`` occurrences in a language: ``lang, size, phrase, n``.

    The phrase of size 0 carries the number of all words. Sequences don't cross
    punctuation or line ends. A longer sequence is only counted where both
    sequences of one word less are frequent, as it can't be frequent otherwise.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("doc", F.xxhash64("lang", "text"))
    sizes, table, frequent = [1, 2][:max_words], None, None
    while sizes:
        # A task has already added up its own counts, so they go to the shuffle as they are.
        found = stored(rows.mapInPandas(_counter(sizes, table, block_words), COUNTED).repartition("fp")
                       .groupBy("fp", F.shiftright("place", 32).alias("check"))
                       .agg(F.min("place").alias("place"), F.sum("n").alias("n"), F.min("size").alias("size"))
                       .where((F.col("n") >= min_count) | (F.col("size") == 0)).drop("check"))
        frequent = found if frequent is None else frequent.union(found)
        last = sizes[-1]
        sizes = [last + 1] if last < max_words else []
        table = mark_table(found.where(F.col("size") == last).select("fp")) if sizes else None
    pointer = F.shiftleft("place", 32)
    looked_at = mark_table(frequent.select(pointer.alias("doc")))

    half = F.shiftrightunsigned("doc", 32)
    texts = (rows.where(marked(looked_at, F.col("doc"))).groupBy("doc").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
             .withColumn("half", half))
    asked = (frequent.groupBy(F.shiftrightunsigned(pointer, 32).alias("half"))
             .agg(F.collect_list(F.struct("fp", "place", "size", "n")).alias("asked")))
    phrase = _phrases("lang", "text", "asked.fp", "asked.place", "asked.size")
    return (texts.join(asked, "half").withColumn("phrase", phrase)
            .select("lang", F.explode(F.arrays_zip("phrase", F.col("asked.size").alias("size"), F.col("asked.n").alias("n"))).alias("p"))
            .where("p.phrase is not null").groupBy("lang", "p.size", "p.phrase").agg(F.max("p.n").alias("n")))


def _part(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def mine_collocations(docs: DataFrame, count: int = 2000, text_col: str = "text", lang_col: str = "lang",
                      max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered: int = COVERED) -> DataFrame:
    """The first phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut where its parts, with ``l`` and ``r``
    occurrences, explain it best; its score is ``a * a / (l * r)`` in millionths.
    Phrases with at least ``covered`` percent of their occurrences inside one
    longer candidate are left out. ``n`` counts all words of the language. A null
    language is ``und``; null and empty texts have no words.
    """
    phrases = stored(frequent_phrases(docs, text_col, lang_col, max_words, min_count))
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    size = F.col("size")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: _part(F.col("phrase"), start, n))))
    longer = (candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))))
    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = (cuts.withColumn("first", _part(F.col("phrase"), F.lit(1), F.col("k")))
            .withColumn("rest", _part(F.col("phrase"), F.col("k") + 1, size - F.col("k"))))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    scored = cuts.withColumn("top", exact["a"] * exact["a"]).withColumn("bottom", exact["l"] * exact["r"]) \
        .withColumn("score", F.expr(f"({SCALE} * top) div bottom"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    total = phrases.where("size = 0").select("lang", "n")
    ranked = first_rows(best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                        [F.desc("score"), F.desc("a"), F.asc("phrase")], count, "rank")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             "n", "score")

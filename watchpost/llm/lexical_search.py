"""Ranked search by shared words: impact-sorted lists read in step, without random access.

Documents are searched in segments. Within one, each word's documents are sorted
by what the word adds to their score. The lists of a query's words are read from
the top, and every document met has a lower bound (what was read of it) and an
upper bound (what unread lists could still add). Reading ends when no other
document can enter or tie, and the bounds of all that remain have met.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.llm.ranking import first_rows
from watchpost.llm.storage import NO_ID, stored

# Queries searched in one pass over the documents.
BLOCK_QUERIES = 10_000
# Documents and list entries of a segment, about 200 MB in a task.
SEGMENT_DOCS = 50_000
SEGMENT_ENTRIES = 4_000_000
# Entries first read from each list; every further read is twice as long.
FIRST_READ = 256

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_KEPT = _UPPER + _LOWER + string.digits.encode() + bytes(range(128, 256))
_FOLD = bytes((c + 32 if c in _UPPER else c) if c in _KEPT else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; A to Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


def _count_terms(vocabulary: dict[bytes, int]):
    """Length of every document, with the numbers and counts of its query words."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.keys()
        for rows in parts:
            lengths, words, counts = [], [], []
            for text in rows["text"]:
                found = terms(text)
                lengths.append(len(found))
                tally = Counter(found)
                shared = known & tally.keys()
                words.append(np.array([vocabulary[w] for w in shared], np.int32))
                counts.append(np.array([tally[w] for w in shared], np.int32))
            yield pd.DataFrame({"id": rows["id"], "n": lengths, "words": words, "counts": counts})

    return count


def word_weight(n_docs: int, n_with_word: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with_word + 1)))


def top_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, count: int,
                  floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that can be among the first ``count``, with their exact scores.

    Each list holds document places and what they gain, highest first. All
    documents that tie with the last one are returned; those below ``floor`` are not.
    """
    lower = np.zeros(size, np.int64)
    seen = np.zeros((len(lists), size), bool)
    unread = np.array([gains[0] if len(gains) else 0 for _, gains in lists], np.int64)
    at, step = 0, FIRST_READ
    while True:
        for i, (places, gains) in enumerate(lists):
            if unread[i]:
                lower[places[at:at + step]] += gains[at:at + step]
                seen[i, places[at:at + step]] = True
                unread[i] = gains[at + step] if at + step < len(gains) else 0
        at, step = at + step, 2 * step
        met = np.flatnonzero(lower)
        least = max(floor, 1)
        if len(met) >= count:
            least = max(least, np.partition(lower[met], -count)[-count])
        if unread.sum() >= least:
            continue  # a document not met yet could still enter or tie
        upper = lower[met] + unread @ ~seen[:, met]
        left = upper >= least
        if (upper[left] == lower[met[left]]).all():
            return met[left], lower[met[left]]


class _Segment:
    """Impact-sorted lists over some documents."""

    def __init__(self, rows: pd.DataFrame, n_docs: int, n_words: int):
        self.ids = rows["id"].to_numpy(np.int64)
        sizes = rows["words"].map(len).to_numpy()
        norm = 75 + 25 * rows["n"].to_numpy(np.int64) * n_docs // n_words
        words, counts = (np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("words", "counts"))
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, sizes))
        order = np.lexsort((-impacts, words))
        self.places, self.impacts = np.repeat(np.arange(len(rows)), sizes)[order], impacts[order]
        self.words = words[order]

    def list_of(self, word: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = np.searchsorted(self.words, [word, word + 1])
        return self.places[start:end], self.impacts[start:end] * weight


def _segments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, entries, docs = [], 0, 0
    for rows in parts:
        rows = rows[rows["words"].map(len) > 0]
        held.append(rows)
        docs, entries = docs + len(rows), entries + int(rows["words"].map(len).sum())
        if docs >= SEGMENT_DOCS or entries >= SEGMENT_ENTRIES:
            yield pd.concat(held, ignore_index=True)
            held, entries, docs = [], 0, 0
    if docs:
        yield pd.concat(held, ignore_index=True)


def _searcher(queries: list[dict[int, int]], n_docs: int, n_words: int, count: int):
    """The best documents of a task for every query; ``queries`` maps words to weights."""
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for rows in _segments(parts):
            segment = _Segment(rows, n_docs, n_words)
            for i, weights in enumerate(queries):
                ids, scores = best[i]
                floor = int(scores[-1]) if len(scores) == count else 0
                found, new = top_documents([segment.list_of(w, x) for w, x in weights.items()], len(rows), count, floor)
                ids, scores = np.append(ids, segment.ids[found]), np.append(scores, new)
                order = np.lexsort((ids, -scores))[:count]
                best[i] = ids[order], scores[order]
        yield pd.DataFrame({"query": np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]),
                            "id": np.concatenate([ids for ids, _ in best] or [[]]).astype(np.int64),
                            "score": np.concatenate([s for _, s in best] or [[]]).astype(np.int64)})

    return search


def search_documents(docs: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "doc_id",
                     text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
                     block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``count`` documents with the highest scores for each query: query id, ``rank``, document id, ``score``.

    Rare words count more, and words of long documents less; a query's repeated
    word counts each time. Equal scores rank by document id, a missing id last.
    Null texts have no words; a query finds only documents that share a word with
    it. Repeated rows of documents rank one by one; equal rows of queries are one
    query. More queries than ``block_queries`` take several passes.
    """
    spark = docs.sparkSession
    asked = stored(queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct())
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    blocks = max(1, -(-asked.count() // block_queries))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        tallies = [Counter(terms(r.text)) for r in part]
        vocabulary = {word: i for i, word in enumerate(sorted(set().union(*tallies)))}
        counted = stored(rows.mapInPandas(_count_terms(vocabulary), "id long, n long, words array<int>, counts array<int>"))
        n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
        weights = [{vocabulary[w]: times * word_weight(n_docs, held[vocabulary[w]])
                    for w, times in tally.items() if vocabulary[w] in held} for tally in tallies]
        best = counted.mapInPandas(_searcher(weights, n_docs, n_words, count), "query int, id long, score long")
        names = spark.createDataFrame([(i, r.id) for i, r in enumerate(part)],
                                      f"query int, name {asked.schema['id'].dataType.simpleString()}")
        ranked = first_rows(best, ["query"], [F.desc("score"), F.asc("id")], count, "rank")
        found.append(ranked.join(F.broadcast(names), "query"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select(F.col("name").alias(query_id_col), "rank",
                         F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")

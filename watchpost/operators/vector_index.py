"""Approximate nearest neighbours: an index of vectors in lists around k-means centres.

Only the lists nearest to a query are searched, with exact scores. How many that
must be is measured: some queries are also searched exactly, and the number of
lists grows until the wanted share of their true neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.operators.retrieval import (NORM_EPS, POOL_SIZE, best_per_query, cosine_top_n, empty_result,
                                           nearest_in_block, usable_vectors)
from watchpost.session import materialize

# Vectors that the centres are fitted on, at most; every vector is indexed.
FIT_ROWS = 100_000
MAX_LISTS = 2_048
# Queries whose true neighbours are looked up to choose the number of lists.
TUNING_QUERIES = 200
RECALL = 0.95
BLOCK_DOCS, BLOCK_QUERIES = 10_000, 16_384


@dataclass(frozen=True)
class VectorIndex:
    """Documents with the list each is in (``_list``), and the unit vectors in the middle of the lists."""
    docs: DataFrame
    centres: np.ndarray

    def nearest_lists(self, vector: Column, count: int) -> Column:
        """Numbers of the ``count`` lists nearest to a vector, nearest first."""
        centres = self.centres

        @F.pandas_udf("array<int>")
        def nearest(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return pd.Series([], dtype=object)
            scores = np.vstack(vectors.to_numpy()) @ centres.T
            return pd.Series(list(np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)))

        return nearest(vector)


def build_index(docs: DataFrame, n_lists: int | None = None, fit_rows: int = FIT_ROWS, seed: int = 7) -> VectorIndex:
    """Index of ``doc_id, embedding``; vectors must have one length and no null elements.

    By default there are as many lists as a list has vectors on average, up to
    ``MAX_LISTS``. The centres are fitted on ``fit_rows`` vectors at most.
    """
    count = docs.count()
    n_lists = n_lists or min(MAX_LISTS, max(1, round(count ** 0.5)))
    pointing = docs.filter(F.exists("embedding", lambda x: x != 0)).select(array_to_vector("embedding").alias("features"))
    if count > fit_rows:
        pointing = pointing.sample(fit_rows / count, seed=seed)
    pointing = materialize(pointing)
    centres = np.zeros((1, len(docs.first()["embedding"])))
    if n_lists > 1 and not pointing.isEmpty():
        model = KMeans(k=n_lists, distanceMeasure="cosine", initMode="random", maxIter=10, seed=seed).fit(pointing)
        centres = np.array(model.clusterCenters())
    index = VectorIndex(docs, centres / (np.linalg.norm(centres, axis=1, keepdims=True) + NORM_EPS))
    listed = docs.select("doc_id", "embedding", index.nearest_lists(F.col("embedding"), 1)[0].alias("_list"))
    return VectorIndex(materialize(listed), index.centres)


def _bundles(index: VectorIndex, sizes: np.ndarray, block_docs: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Lists in bundles of about ``block_docs`` documents, neighbours together.

    Returns the place of every list's first document in that order, and the lists
    of each bundle. A list with many documents is in several bundles.
    """
    count = max(1, -(-int(sizes.sum()) // block_docs))
    leader = np.argmax(index.centres @ index.centres[:count].T, axis=1)
    order = np.argsort(leader, kind="stable")
    start = np.empty(len(sizes), np.int64)
    start[order] = np.cumsum(sizes[order]) - sizes[order]
    first, last = start // block_docs, (start + sizes - 1) // block_docs
    return start, [np.flatnonzero((first <= b) & (b <= last) & (sizes > 0)) for b in range(count)]


def search_index(index: VectorIndex, queries: DataFrame, n: int, n_probes: int, skip_self: bool = False,
                 block_docs: int = BLOCK_DOCS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The best ``n`` documents of the ``n_probes`` lists nearest to each query, by exact cosine.

    A query is sent once to each bundle of lists that holds some of its own, not
    once to every list. Many queries of a bundle are split into parts.
    """
    qtype = queries.schema["query_id"].dataType.simpleString()
    dtype = index.docs.schema["doc_id"].dataType.simpleString()
    vtype = queries.schema["embedding"].dataType.simpleString()
    centres, sizes = index.centres, np.zeros(len(index.centres), np.int64)
    for number, size in index.docs.groupBy("_list").count().collect():  # at most one row per list
        sizes[number] = size
    start, bundles = _bundles(index, sizes, block_docs)
    parts = max(1, -(-queries.count() // block_queries))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nearest = np.argsort(-(np.vstack(batch["qvec"].to_numpy()) @ centres.T), axis=1, kind="stable")[:, :n_probes]
            probed = np.zeros((len(batch), len(centres)), bool)
            np.put_along_axis(probed, nearest, True, axis=1)
            for number, lists in enumerate(bundles):
                wanted = probed[:, lists].any(axis=1)
                marks = np.packbits(probed[wanted][:, lists], axis=1)
                yield batch[wanted].assign(_bundle=number, probed=[m.tobytes() for m in marks])

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "doc_id": [], "score": []})]
        if len(asked) and len(held):
            lists = bundles[held["_bundle"].iloc[0]]
            probed = np.unpackbits(np.vstack([np.frombuffer(p, np.uint8) for p in asked["probed"]]), axis=1).astype(bool)
            for number, docs in held.groupby("_list"):
                mine = asked[probed[:, np.searchsorted(lists, number)]]
                if len(mine):
                    found.append(nearest_in_block(mine, docs, n, skip_self))
        best = pd.concat(found[1:] or found).sort_values(["query_id", "score", "doc_id"], ascending=[True, False, True])
        return best[best.groupby("query_id", dropna=False).cumcount() < n]

    sent = (queries.select("query_id", F.col("embedding").alias("qvec"),
                           F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("_part"))
            .mapInPandas(send, f"query_id {qtype}, qvec {vtype}, _part long, _bundle int, probed binary"))
    starts, held_by = (F.array(*[F.lit(int(x)) for x in values])[F.col("_list")] for values in (start, np.maximum(sizes, 1)))
    held = (index.docs.select("doc_id", F.col("embedding").alias("dvec"), "_list",
                              F.floor((starts + F.pmod(F.xxhash64("doc_id"), held_by)) / block_docs).cast("int").alias("_bundle"))
            .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    partial = (sent.groupBy("_bundle", "_part").cogroup(held.groupBy("_bundle", "_part"))
               .applyInPandas(search, f"query_id {qtype}, doc_id {dtype}, score double"))
    return best_per_query(partial, n)


def choose_probes(index: VectorIndex, queries: DataFrame, n: int, recall: float = RECALL, skip_self: bool = False,
                  sample: int = TUNING_QUERIES) -> int:
    """Lists to search so that ``recall`` of the true ``n`` nearest documents are found, by a sample of queries.

    A true neighbour is found as soon as its own list is searched.
    """
    tried = materialize(queries.orderBy(F.xxhash64("query_id")).limit(sample).select("query_id", "embedding"))
    true = cosine_top_n(tried, index.docs, n, skip_self=skip_self)
    order = tried.select("query_id", index.nearest_lists(F.col("embedding"), len(index.centres)).alias("_order"))
    place = (true.join(index.docs.select("doc_id", "_list"), "doc_id").join(order, "query_id")
             .select(F.array_position("_order", F.col("_list")).alias("place")))
    places = np.sort([r.place for r in place.collect()])
    return int(places[int(np.ceil(recall * len(places))) - 1]) if len(places) else 1


def approx_top_n(queries: DataFrame, docs: DataFrame, n: int = POOL_SIZE, recall: float = RECALL,
                 skip_self: bool = False) -> DataFrame:
    """About the ``n`` most similar documents per query, ranked by their exact cosine: query_id, rank, doc_id, score.

    ``queries`` has (query_id, embedding), ``docs`` (doc_id, embedding). Vectors
    that can't be scored are skipped, and each length has an index of its own. A
    query whose lists hold fewer than ``n`` documents is searched exactly, so it
    gets as many rows as there are documents, up to ``n``.
    """
    queries, docs = usable_vectors(queries), usable_vectors(docs)
    result = empty_result(queries, docs)
    for [length] in docs.select("_dim").distinct().collect():
        own = docs.filter(F.col("_dim") == length)
        asked = queries.filter(F.col("_dim") == length)
        index = build_index(own.select("doc_id", "embedding"))
        probes = choose_probes(index, asked, n, recall, skip_self)
        found = materialize(search_index(index, asked, n, probes, skip_self))
        full = found.filter(F.col("rank") == n).select("query_id")
        short = materialize(asked.join(full, "query_id", "left_anti"))
        if not short.isEmpty():
            found = found.join(full, "query_id", "left_semi").union(cosine_top_n(short, own, n, skip_self=skip_self))
        result = result.union(found)
    return result

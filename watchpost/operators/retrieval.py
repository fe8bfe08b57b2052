"""Policy-document retrieval: loading, embedding, nearest neighbours, boosting, MMR.

Nearest-neighbour search never forms a cross join. Documents are split into
bounded blocks and each query is copied once per block; queries and documents
are cogrouped by block and a vectorized NumPy kernel keeps only the top ``n``
per query and block. The partial lists are then merged per query with a
bounded window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions import jsonvals as J
from watchpost.functions.columns import is_blank
from watchpost.session import materialize

REQUIRED_DOC_FIELDS = ("doc_id", "title", "category", "body")
NORM_EPS = 1e-12
CATEGORY_BONUS = 0.3
MMR_LAMBDA = 0.5
MMR_K = 3
POOL_SIZE = 10
# Documents, and numbers in their vectors, that are sent to every task at most: 8 MB.
SMALL_INDEX_DOCS = 4_096
SMALL_INDEX_VALUES = 2_000_000
# Queries scored against a block of documents at a time: 40 MB of scores for 20,000 documents.
QUERY_SLICE = 256


class NoValidDocumentsError(ValueError):
    """Raised when a document load yields no valid document."""


class InvalidDocumentLineError(ValueError):
    """Raised in strict mode for the first invalid document line."""


def classify_kb_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line with its verdict: ``ok``, ``bad_json`` (not one
    standard JSON object) or ``missing_field`` (a required key absent or not text)."""
    v = F.try_parse_json("line")
    fields_ok = F.lit(True)
    for f in REQUIRED_DOC_FIELDS:
        fields_ok = fields_ok & J.is_text(F.try_variant_get(v, f"$.{f}", "variant"))
    reason = (F.when(~J.is_object(v), "bad_json").when(~fields_ok, "missing_field")
               .otherwise("ok"))
    out = lines.filter(~is_blank("line")).withColumn("reason", reason)
    for f in REQUIRED_DOC_FIELDS:
        out = out.withColumn(f, F.when(F.col("reason") == "ok",
                                       F.try_variant_get(v, f"$.{f}", "string")))
    return out


def load_documents(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid documents (latest line per doc_id) and quarantined lines.

    In strict mode the first invalid line is an error; with no valid document
    the load fails.
    """
    classified = classify_kb_lines(lines)
    quarantine = classified.filter(F.col("reason") != "ok").select("line_no", "reason", "line")
    if strict:
        first = quarantine.orderBy("line_no").limit(1).collect()
        if first:
            raise InvalidDocumentLineError(
                f"line {first[0]['line_no']} is invalid: {first[0]['reason']}")
    docs = (classified.filter(F.col("reason") == "ok")
                      .groupBy("doc_id")
                      .agg(F.max_by(F.struct("title", "category", "body", "line_no"), "line_no")
                           .alias("_d"))
                      .select("doc_id", "_d.title", "_d.category", "_d.body", "_d.line_no"))
    if docs.limit(1).count() == 0:
        raise NoValidDocumentsError("no valid policy document in the input")
    return docs, quarantine


def document_text(docs: DataFrame) -> Column:
    return F.concat(F.col("title"), F.lit("\n"), F.col("body"))


def hashed_embedding(df: DataFrame, text_col: str, out_col: str = "embedding",
                     dim: int = 384) -> DataFrame:
    """Offline encoder: lower-cased word tokens hashed into ``dim`` counts and
    L2-normalized, as ``array<float>``. Runs in the JVM (Spark ML transformers)."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=r"\W+", toLowercase=True)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim)
    norm = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    out = norm.transform(tf.transform(tok.transform(df)))
    return out.withColumn(out_col, vector_to_array("_unit", "float32")).drop("_tok", "_tf", "_unit")


def encoder_embedding(df: DataFrame, text_col: str, encoder: Callable[[list[str]], np.ndarray],
                      out_col: str = "embedding") -> DataFrame:
    """Embed with a caller's batch encoder (loaded once per task), normalized to unit length."""
    @F.pandas_udf("array<float>")
    def encode(batches):
        for texts in batches:
            m = np.asarray(encoder(texts.fillna("").tolist()), dtype=np.float64)
            m = m / (np.linalg.norm(m, axis=1, keepdims=True) + NORM_EPS)
            yield pd.Series(list(m.astype(np.float32)))
    return df.withColumn(out_col, encode(F.col(text_col)))


def embed_documents(docs: DataFrame, encoder=None, dim: int = 384) -> DataFrame:
    """Vector index rows: doc_id, category, title, body and a unit embedding of
    title + newline + body."""
    with_text = docs.withColumn("_text", document_text(docs))
    if encoder is None:
        out = hashed_embedding(with_text, "_text", dim=dim)
    else:
        out = encoder_embedding(with_text, "_text", encoder)
    return out.drop("_text")


def nearest_in_block(q: pd.DataFrame, d: pd.DataFrame, n: int, skip_self: bool) -> pd.DataFrame:
    """The ``n`` most similar documents of a block for each of its queries.

    Scores are formed for a slice of queries at a time, in single precision, which
    takes about half the time. Those within its error of the cut are computed again
    one by one in doubles, so that equal vectors score exactly alike and ties go to
    the lower document id.
    """
    d = d.iloc[np.argsort(d["doc_id"].to_numpy(), kind="stable")]
    q_ids, d_ids = q["query_id"].to_numpy(), d["doc_id"].to_numpy()
    qm = np.vstack(q["qvec"].to_numpy()).astype(np.float64)
    dm = np.vstack(d["dvec"].to_numpy()).astype(np.float64)
    qn, dn = (np.sqrt(np.einsum("ij,ij->i", m, m)) + NORM_EPS for m in (qm, dm))
    q_units, d_units = ((m / norms[:, None]).astype(np.float32) for m, norms in ((qm, qn), (dm, dn)))
    # Twice the greatest error of a product of unit vectors, and some for their own rounding.
    error = 2 * (qm.shape[1] + 4) * float(np.finfo(np.float32).eps)
    found, cut = [], max(0, len(d) - n)
    for at in range(0, len(q), QUERY_SLICE):
        part = slice(at, at + QUERY_SLICE)
        scores = q_units[part] @ d_units.T
        if skip_self:
            scores[q_ids[part, None] == d_ids] = -np.inf
        least = np.partition(scores, cut, axis=1)[:, cut] - error
        row, col = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", qm[part][row], dm[col]) / (qn[part][row] * dn[col])
        order = np.lexsort((col, -exact, row))
        row, col, exact = row[order], col[order], exact[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < n
        found.append(pd.DataFrame({"query_id": q_ids[part][row[first]], "doc_id": d_ids[col[first]],
                                   "score": exact[first]}))
    return pd.concat(found, ignore_index=True)


def best_per_query(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest scores of each query, ranked; ties go to the lower document id."""
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (found.withColumn("rank", F.row_number().over(w))
                 .filter(F.col("rank") <= n)
                 .select("query_id", F.col("rank").cast("int"), "doc_id", "score"))


def blocked_top_n(queries_by_block: DataFrame, docs_by_block: DataFrame, n: int, skip_self: bool = False,
                  block_cols: tuple[str, ...] = ("_blk", "_dim")) -> DataFrame:
    """Top ``n`` per query over the blocks each query is sent to.

    Both inputs carry ``block_cols``; queries have (query_id, qvec), docs (doc_id, dvec).
    """
    qtype = queries_by_block.schema["query_id"].dataType.simpleString()
    dtype = docs_by_block.schema["doc_id"].dataType.simpleString()

    def kernel(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"query_id": [], "doc_id": [], "score": []})
        return nearest_in_block(q, d, n, skip_self)

    partial = (queries_by_block.select(*block_cols, "query_id", "qvec").groupBy(*block_cols)
               .cogroup(docs_by_block.select(*block_cols, "doc_id", "dvec").groupBy(*block_cols))
               .applyInPandas(kernel, f"query_id {qtype}, doc_id {dtype}, score double"))
    return best_per_query(partial, n)


def small_index_top_n(queries: DataFrame, docs: DataFrame, n: int, skip_self: bool = False) -> DataFrame:
    """Top ``n`` per query over few documents, which go to every task, so no query vector is shuffled."""
    qtype = queries.schema["query_id"].dataType.simpleString()
    dtype = docs.schema["doc_id"].dataType.simpleString()
    held = docs.select("_dim", "doc_id", F.col("embedding").alias("dvec")).toPandas()
    by_length = dict(list(held.groupby("_dim")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, asked in batch.groupby("_dim"):
                if length in by_length:
                    yield nearest_in_block(asked, by_length[length], n, skip_self)

    return best_per_query(queries.select("_dim", "query_id", F.col("embedding").alias("qvec"))
                          .mapInPandas(search, f"query_id {qtype}, doc_id {dtype}, score double"), n)


def empty_result(queries: DataFrame, docs: DataFrame) -> DataFrame:
    qt = queries.schema["query_id"].dataType.simpleString()
    dt_ = docs.schema["doc_id"].dataType.simpleString()
    return queries.sparkSession.createDataFrame(
        [], f"query_id {qt}, rank int, doc_id {dt_}, score double")


def sized_blocks(count: int, per_block: int) -> int:
    return max(1, math.ceil(count / per_block))


def usable_vectors(df: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Rows whose vector can be scored (not null, not empty, no null or NaN element),
    with its length in ``_dim``: only vectors of equal length are compared."""
    v = F.col(vec_col)
    ok = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    return df.filter(ok).withColumn("_dim", F.size(v))


def cosine_top_n(queries: DataFrame, docs: DataFrame, n: int = POOL_SIZE,
                 docs_per_block: int = 20_000, queries_per_block: int = 4_096,
                 skip_self: bool = False) -> DataFrame:
    """Exact ``n`` most similar documents per query (cosine, ties by lower doc id).

    ``queries`` has (query_id, embedding), ``docs`` (doc_id, embedding). Blocks
    are sized from bounded counts so each cogroup holds at most about
    ``queries_per_block`` queries and ``docs_per_block`` documents; queries stay
    where they are if there are few documents. Vectors
    that cannot be scored are skipped, and a query only meets documents of
    its own vector length. With ``skip_self`` no query finds the document of its
    own id, as when one table is searched with its own rows.
    """
    queries, docs = usable_vectors(queries), usable_vectors(docs)
    n_docs, n_values = docs.agg(F.count(F.lit(1)), F.sum("_dim")).first()
    if n_docs == 0:
        return empty_result(queries, docs)
    if n_docs <= min(docs_per_block, SMALL_INDEX_DOCS) and n_values <= SMALL_INDEX_VALUES:
        return materialize(small_index_top_n(queries, docs, n, skip_self))
    n_queries = queries.count()
    d_blocks = sized_blocks(n_docs, docs_per_block)
    q_blocks = sized_blocks(n_queries, queries_per_block)
    d = docs.select("doc_id", "_dim", F.col("embedding").alias("dvec"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(d_blocks)).alias("_db"))
    q = queries.select("query_id", "_dim", F.col("embedding").alias("qvec"),
                       F.pmod(F.xxhash64("query_id"), F.lit(q_blocks)).alias("_qb"))
    d = d.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    q = q.withColumn("_db", F.explode(F.sequence(F.lit(0), F.lit(d_blocks - 1))))
    blk = F.col("_qb") * F.lit(d_blocks) + F.col("_db")
    # The pool (n rows per query) feeds boosting, sizing and re-ranking; it is
    # checkpointed once so the kernels never run twice.
    return materialize(blocked_top_n(q.withColumn("_blk", blk), d.withColumn("_blk", blk), n, skip_self))


def category_boost(pool: DataFrame, query_category: DataFrame, doc_category: DataFrame,
                   bonus: float = CATEGORY_BONUS) -> DataFrame:
    """Re-rank each query's pool: relevance = score + bonus for documents in the
    query's hinted category. The raw cosine stays in ``score``."""
    p = (pool.join(query_category.select("query_id", F.col("category").alias("_hint")),
                   "query_id", "left")
             .join(doc_category.select("doc_id", F.col("category").alias("_cat")), "doc_id",
                   "left"))
    rel = F.col("score") + F.when(F.col("_cat") == F.col("_hint"), F.lit(bonus)).otherwise(0.0)
    w = Window.partitionBy("query_id").orderBy(F.desc("relevance"), F.asc("doc_id"))
    return (p.withColumn("relevance", rel)
             .withColumn("pool_rank", F.row_number().over(w).cast("int"))
             .select("query_id", "pool_rank", "doc_id", "relevance", "score", "rank"))


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of unit length; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors))))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows / (np.linalg.norm(rows, axis=1, keepdims=True) + NORM_EPS)


def _mmr_kernel(k: int, lam: float):
    """Picks for all queries of a group, a slice of them at a time."""
    def picks(pools: pd.DataFrame, query: np.ndarray, units: np.ndarray) -> pd.DataFrame:
        place = np.arange(len(query)) - np.searchsorted(query, query)
        shape = (query[-1] + 1, place.max() + 1)
        row, relevance, free = np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape, bool)
        row[query, place], relevance[query, place], free[query, place] = np.arange(len(query)), pools["relevance"], True
        vectors = np.zeros((*shape, units.shape[1]))
        vectors[query, place] = units[pools["at"]]
        penalty, each, found = np.zeros(shape), np.arange(shape[0]), []
        for rank in range(1, k + 1):
            value = np.where(free, lam * relevance - (1 - lam) * penalty, -np.inf)
            best = np.argmax(value, axis=1)  # first maximum: earliest pool position
            picked = pools.iloc[row[each, best][free[each, best]]]
            found.append(picked[["query_id", "doc_id", "score"]].assign(rank=rank))
            free[each, best] = False
            sims = np.einsum("qpd,qd->qp", vectors, vectors[each, best])
            penalty = sims if rank == 1 else np.maximum(penalty, sims)
        return pd.concat(found)

    def kernel(members: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        places = pd.DataFrame({"doc_id": vectors["vec_id"], "at": np.arange(len(vectors))})
        pools = members.dropna(subset=["query_id"]).merge(places, on="doc_id").sort_values(["query_id", "rank"])
        if pools.empty:
            return pd.DataFrame({"query_id": [], "rank": [], "doc_id": [], "score": []})
        units = _unit_rows(vectors["vec"])
        query = np.cumsum(~pools["query_id"].duplicated().to_numpy()) - 1
        cuts = np.searchsorted(query, np.arange(0, query[-1] + 1 + QUERY_SLICE, QUERY_SLICE))
        found = [picks(pools.iloc[a:b], query[a:b] - query[a], units) for a, b in zip(cuts, cuts[1:]) if b > a]
        return pd.concat(found)[["query_id", "rank", "doc_id", "score"]]

    return kernel


def pool_vectors(members: DataFrame, doc_vectors: DataFrame) -> DataFrame:
    """The vectors that each group ``_g`` of pools needs, once however many pools hold the document."""
    return (members.select("_g", "doc_id").distinct()
                   .join(doc_vectors.select("doc_id", "embedding"), "doc_id").toDF("vec_id", "vec_group", "vec"))


def mmr_rerank(boosted: DataFrame, doc_vectors: DataFrame, k: int = MMR_K,
               lam: float = MMR_LAMBDA, queries_per_group: int = 1_024) -> DataFrame:
    """Greedy maximal marginal relevance (Carbonell and Goldstein, 1998).

    Each step picks the unpicked pool member maximizing lam * relevance -
    (1 - lam) * its greatest cosine to the picked ones (0 at the first step);
    ties go to the earlier pool position (cosine rank). Pools (at most the
    top-n rows per query) are grouped into buckets of about
    ``queries_per_group`` queries, and each bucket runs one NumPy kernel, which
    gets every vector once.
    """
    n_groups = sized_blocks(boosted.select("query_id").distinct().count(), queries_per_group)
    qtype = boosted.schema["query_id"].dataType.simpleString()
    dtype = boosted.schema["doc_id"].dataType.simpleString()
    members = boosted.select("query_id", "rank", "doc_id", "relevance", "score",
                             F.pmod(F.xxhash64("query_id"), F.lit(n_groups)).alias("_g"))
    return (members.groupBy("_g").cogroup(pool_vectors(members, doc_vectors).groupBy("vec_group"))
                   .applyInPandas(_mmr_kernel(k, lam),
                                  f"query_id {qtype}, rank int, doc_id {dtype}, score double"))


def routing_accuracy(top: DataFrame, expected: DataFrame, doc_category: DataFrame) -> DataFrame:
    """Share of labelled queries whose rank-1 document has the expected category;
    a query without results is a miss."""
    first = (top.filter(F.col("rank") == 1)
                .join(doc_category.select("doc_id", F.col("category").alias("_got")), "doc_id"))
    hits = (expected.join(first.select("query_id", "_got"), "query_id", "left")
                    .withColumn("hit", F.coalesce(F.col("_got") == F.col("category"), F.lit(False))))
    return hits.agg(F.count(F.lit(1)).alias("n_queries"),
                    F.count_if("hit").alias("n_hits"),
                    F.try_divide(F.count_if("hit"), F.count(F.lit(1))).alias("accuracy"),
                    F.coalesce(F.bool_and("hit"), F.lit(False)).alias("all_hit"))

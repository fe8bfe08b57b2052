"""Retrieval jobs: the policy document store, its vector index and per-incident retrieval."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.operators import retrieval as RT
from watchpost.operators.views import incident_queries
from watchpost.plans.incidents import INCIDENT_INPUTS, incidents_from, input_version
from watchpost.session import materialize
from watchpost.sources.tables import read_table, write_table

EMBED_DIM = 384


def policy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _ = RT.load_documents(read_table(spark, data_dir, "kb_lines"))
    return docs


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = RT.load_documents(read_table(spark, data_dir, "kb_lines"))
    return bad


def run_load_documents(spark: SparkSession, data_dir: str, out_dir: str,
                       strict: bool = False) -> dict[str, str]:
    """Overwrite the documents table and the quarantine of invalid lines."""
    docs, bad = RT.load_documents(read_table(spark, data_dir, "kb_lines"), strict=strict)
    paths = {"documents": os.path.join(out_dir, "documents"),
             "quarantine": os.path.join(out_dir, "kb_quarantine")}
    write_table(docs, paths["documents"])
    write_table(bad, paths["quarantine"])
    return paths


def document_index(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """The vector index over the policy documents (rebuilt in full)."""
    return RT.embed_documents(policy_documents(spark, data_dir), encoder, EMBED_DIM)


def run_rebuild_index(spark: SparkSession, data_dir: str, out_dir: str, encoder=None) -> str:
    path = os.path.join(out_dir, "document_index")
    write_table(document_index(spark, data_dir, encoder), path)
    return path


def incident_retrieval(spark: SparkSession, data_dir: str, encoder=None, k: int = RT.MMR_K,
                       pool: int = RT.POOL_SIZE, incidents: DataFrame | None = None
                       ) -> DataFrame:
    """Three ranked documents per incident: query text, cosine pool, category
    bonus and MMR re-rank, with title, category, body and scores."""
    index = document_index(spark, data_dir, encoder)
    incidents = incidents if incidents is not None else incidents_from(spark, data_dir)
    queries = incident_queries(incidents).withColumnRenamed(
        "incident_id", "query_id")
    if encoder is None:
        q = RT.hashed_embedding(queries, "query_text", dim=EMBED_DIM)
    else:
        q = RT.encoder_embedding(queries, "query_text", encoder)
    top = RT.cosine_top_n(q.select("query_id", "embedding"), index.select("doc_id", "embedding"),
                          pool)
    boosted = RT.category_boost(top, queries.select("query_id", "category"),
                                index.select("doc_id", "category"))
    picked = RT.mmr_rerank(boosted, index.select("doc_id", "embedding"), k)
    return (picked.join(index.select("doc_id", "title", "category", "body"), "doc_id")
                  .select(F.col("query_id").alias("incident_id"), "rank", "doc_id", "title",
                          "category", "body", "score",
                          F.bround("score", 3).alias("score_rounded")))


# Retrievals already computed in this application, by input folder and version.
_RETRIEVED: dict[tuple, DataFrame] = {}


def retrieval_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-incident retrieval for downstream jobs (prompts, summaries), with the
    default encoder. It is checkpointed once and reused within one application
    while the input files are unchanged, as a written retrieval table would be."""
    version = input_version(data_dir, (*INCIDENT_INPUTS, "kb_lines"))
    if version is None:
        return incident_retrieval(spark, data_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), version)
    if key not in _RETRIEVED:
        _RETRIEVED[key] = materialize(
            incident_retrieval(spark, data_dir, incidents=incidents_from(spark, data_dir)))
    return _RETRIEVED[key]

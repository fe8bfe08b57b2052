"""Exact duplicates: one row stays of all documents with the same text.

Copies are combined in three steps, each of which compares whole texts and not
only their digests: within a task, within a salted digest group, and over the
salts. A text that a third of all rows share therefore reaches the last step as
one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.session import materialize

SALTS = 16


def squeezed(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _groups(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct content, partitioned by digest."""
    local = (rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
             .groupBy("digest", "content", "salt")
             .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (local.repartition("digest").groupBy("digest", "content")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def _with_groups(docs: DataFrame, id_col: str, text_col: str, digest, salts: int,
                 carry: Column | None = None, only_kept: bool = False) -> DataFrame:
    content = squeezed(F.col(text_col))
    extra = [] if carry is None else [carry.alias("row")]
    rows = (docs.select(F.col(id_col).alias("id"), content.alias("content"), *extra)
            .withColumn("digest", digest(F.col("content"))))
    groups = _groups(rows.drop("row"), salts)
    by_digest = materialize(groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size")))
    if by_digest.where("texts > 1").isEmpty():
        keys, groups, rows = ["digest"], by_digest.drop("texts"), rows.drop("content")
    else:  # different texts under one digest: only the text itself tells the groups apart
        keys = ["digest", "content"]
    if not only_kept:
        return rows.join(groups, keys)
    # A copy's id is part of the key, so that a large group of copies spreads over the tasks.
    id_key = F.coalesce(F.col("id").cast("string"), F.lit(""))
    kept_key = F.coalesce(F.col("keep_id").cast("string"), F.lit(""))
    keys = [*keys, "id_key"]
    return (rows.withColumn("id_key", id_key)
            .join(groups.withColumn("id_key", kept_key).select(keys), keys, "left_semi")
            .dropDuplicates(keys))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest=sha256, salts: int = SALTS) -> DataFrame:
    """Group of every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after white space is squeezed. The row with
    the smallest id stays. Null texts count as empty. Rows without an id never
    stay if a copy has one; rows that repeat an id are all marked as kept when
    it is the smallest. An empty input gives an empty result.
    """
    return _with_groups(docs, id_col, text_col, digest, salts).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      digest=sha256, salts: int = SALTS) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Exactly one row stays of each text, also where rows repeat their id or have
    none. The groups are those of `exact_groups`.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return _with_groups(docs, id_col, text_col, digest, salts, row, only_kept=True).select("row.*")

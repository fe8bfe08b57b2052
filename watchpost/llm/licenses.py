"""Licence scan: texts and notices looked up by the digest of a canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.llm.license_digests import WHOLE_TEXTS
from watchpost.llm.license_texts import LICENSES

# Spellings that mean the same in a licence, with the one that stands for both.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "favour": "favor", "noncommercial": "non commercial",
    "organisation": "organization", "merchantibility": "merchantability", "per cent": "percent",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
    "v2": "version 2", "v3": "version 3", "v2 0": "version 2 0", "gnu gpl": "gnu general public license",
}


# Every known text speaks of one of these.
LIKELY = r"(?i)licen[cs]|permission|redistribution"


def canonical(text: Column) -> Column:
    """Lower case without copyright lines and punctuation, with one spelling for equivalent words."""
    c = F.lower(F.coalesce(text, F.lit("")))
    c = F.regexp_replace(c, r"(?m)^[^\p{L}\n]*(copyright\s*(\(c\)|©|\d{4}|by\b|\[)|\(c\)|©|all rights reserved).*$", " ")
    c = F.trim(F.regexp_replace(c, r"[^\p{L}\p{N}]+", " "))
    for other, word in EQUIVALENT.items():
        c = F.regexp_replace(c, rf"\b{other}\b", word)
    return c


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Digests of known texts and notices, or of ``texts`` only: ``digest, license_id``."""
    rows = [(name, t) for name, some in (texts or LICENSES).items() for t in some]
    form = canonical(F.col("text"))
    known = spark.createDataFrame(rows, "license_id string, text string").select(F.sha2(form, 256).alias("digest"), "license_id")
    if texts is None:
        whole = [(digest, name) for name, some in WHOLE_TEXTS.items() for digest in some]
        known = known.union(spark.createDataFrame(whole, "digest string, license_id string"))
    return known.distinct()


def find_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Known licences in each document: ``doc_id, scope, line, license_id``.

    Looked up are whole documents, paragraphs, and single lines. ``line`` is the
    place of the line or paragraph (both from 0; null for whole documents). The
    table of known digests is fixed and small, so it is broadcast. Null texts
    hold no licence.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    text = F.coalesce(F.col(text_col), F.lit(""))
    scopes = F.array(F.struct(F.lit("document").alias("scope"), F.array(text).alias("parts")),
                     F.struct(F.lit("paragraph").alias("scope"), F.split(text, r"\n\s*\n").alias("parts")),
                     F.struct(F.lit("line").alias("scope"), F.split(text, r"\n").alias("parts")))
    # One part means that the wider scope is the same text.
    parts = (docs.select(F.col(id_col).alias("id"), F.explode(scopes).alias("s"))
             .where((F.col("s.scope") == "document") | (F.size("s.parts") > 1))
             .select("id", "s.scope", F.posexplode("s.parts").alias("place", "part")))
    told = parts.where(F.col("part").rlike(LIKELY)).withColumn("digest", F.sha2(canonical(F.col("part")), 256))
    return told.join(F.broadcast(known), "digest").select(
        F.col("id").alias(id_col), "scope",
        F.when(F.col("scope") != "document", F.col("place")).alias("line"), "license_id")


def license_report(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per id: ``doc_id, licenses, n_notices, whole_text``.

    ``licenses`` lists what the document names, sorted; ``whole_text`` is the
    licence that makes up the entire document, if any.
    """
    found = find_licenses(docs, known, id_col, text_col).withColumnRenamed(id_col, "id")
    every = docs.select(F.col(id_col).alias("id"), F.lit(None).cast("string").alias("scope"),
                        F.lit(None).cast("int").alias("line"), F.lit(None).cast("string").alias("license_id"))
    return every.union(found).groupBy("id").agg(
        F.array_sort(F.collect_set("license_id")).alias("licenses"),
        F.count("license_id").alias("n_notices"),
        F.min(F.when(F.col("scope") == "document", F.col("license_id"))).alias("whole_text")) \
        .withColumnRenamed("id", id_col)

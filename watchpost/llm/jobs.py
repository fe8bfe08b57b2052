"""Corpus jobs over the tables of a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.llm import (collocations, decontaminate, exact_dedup, huffman, lexical_search, licenses, line_dedup,
                           main_text, packing, quality, set_similarity, simhash, surrogates)
from watchpost.llm.storage import read_corpus, scratch_path, stored
from watchpost.llm.tokens import token_ids


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    found = decontaminate.find_contamination(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        read_corpus(spark, data_dir, "benchmark"), "found")
    return found.select("doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def is_held_out(doc_id: F.Column) -> F.Column:
    """A quarter of the documents, whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> quality.LineField | None:
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return quality.fit_on_sample(read_corpus(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on labelled ones."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.withColumn("q", quality.quality_of(F.col("text"), quality_model(spark, data_dir)))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "q.score",
                         (F.col("q.score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether its row stays."""
    return exact_dedup.exact_groups(read_corpus(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences, with their ids' checksum."""
    packed = packing.pack_documents(read_corpus(spark, data_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"), payload=F.crc32("ids"))
    return packed.withColumnRenamed("payload", "ids_crc32")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents"))


def encoded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a compressed token file and read every document back."""
    docs = read_corpus(spark, data_dir, "documents")
    ids = token_ids(F.col("text"), tokenizer_file("word_bpe_49k.json"), end_id=2, id_type="<u2")
    path = scratch_path(spark)
    huffman.write_token_file(stored(docs.select(F.col("doc_id").alias("id"), ids.alias("ids"))), path,
                             id_type="<u2")
    return huffman.read_token_file(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_corpus(spark, data_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or consists of."""
    return licenses.license_report(read_corpus(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data; the key is the application's own unless configured."""
    key = spark.conf.get("watchpost.surrogate.key", spark.sparkContext.applicationId)
    return surrogates.replace_personal_data(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without runs of lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(read_corpus(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by shared runs of four words, of which 85 percent must agree."""
    return set_similarity.similar_groups(read_corpus(spark, data_dir, "documents"), size=4, percent=85)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together far more often than apart."""
    return collocations.mine_collocations(read_corpus(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item by shared words."""
    return lexical_search.search_documents(read_corpus(spark, data_dir, "documents"),
                                           read_corpus(spark, data_dir, "benchmark"))

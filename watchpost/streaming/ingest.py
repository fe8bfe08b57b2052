"""Incremental ingest of the badge feed into the canonical logs table.

The feed arrives as Parquet files in a landing folder. Each micro-batch is
canonicalised row by row (sentinels dropped, zones cleaned, outcomes recoded)
and appended to the canonical logs table, which is partitioned by log date.

Exactly-once without unbounded streaming state: a re-delivered copy of a log
carries the same ``log_timestamp`` as the original, so it can only collide
with rows of the same date partition. Each batch is deduplicated on
``log_id`` and anti-joined against just the date partitions it touches. A
batch replayed after a crash finds its own rows already written and appends
nothing twice; no watermark drops anything, however late a copy arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from watchpost.operators.normalize import canonical_log_rows
from watchpost.schemas import BADGE_SWIPES, CANONICAL_LOGS

DATE_COLUMN = "log_date"


def read_feed_stream(spark: SparkSession, landing_dir: str, schema=BADGE_SWIPES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def in_dates(dates: list, column: str = DATE_COLUMN) -> F.Column:
    """Partition filter for the given dates; a null date (a row without a
    timestamp) selects the null partition."""
    present = [d for d in dates if d is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    return (cond | F.col(column).isNull()) if len(present) < len(dates) else cond


def append_new_logs(batch: DataFrame, table_path: str) -> None:
    """Append the canonical rows of ``batch`` whose ``log_id`` the table lacks."""
    spark = batch.sparkSession
    rows = (batch.dropDuplicates(["log_id"])
                 .withColumn(DATE_COLUMN, F.to_date("log_timestamp"))
                 .persist())
    try:
        table = read_if_present(spark, table_path)
        if table is not None:
            # The dates one batch touches: a short list that prunes the read
            # to those partitions.
            dates = [r[0] for r in rows.select(DATE_COLUMN).distinct().collect()]
            stored = (table.filter(in_dates(dates))
                           .select(F.col(DATE_COLUMN).alias("_sd"), F.col("log_id").alias("_sid")))
            rows = rows.join(stored, F.col(DATE_COLUMN).eqNullSafe(F.col("_sd"))
                             & (F.col("log_id") == F.col("_sid")), "left_anti")
        (rows.select(*CANONICAL_LOGS.fieldNames(), DATE_COLUMN)
             .write.mode("append").partitionBy(DATE_COLUMN).parquet(table_path))
    finally:
        rows.unpersist()


def ingest_canonical_logs(raw_stream: DataFrame, table_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingest: canonicalise the raw badge stream and append new logs.

    ``available_now`` processes everything landed so far in as many
    micro-batches as the source allows, then stops; otherwise the query runs
    until stopped. Progress is kept in ``checkpoint_path`` and a restart
    resumes from it.
    """
    canonical = canonical_log_rows(raw_stream)
    writer = (canonical.writeStream
                       .foreachBatch(lambda batch, _batch_id: append_new_logs(batch, table_path))
                       .option("checkpointLocation", checkpoint_path)
                       .queryName("canonical_logs_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_canonical_logs(spark: SparkSession, table_path: str) -> DataFrame:
    """The canonical logs table written by the ingest, in its canonical columns."""
    return spark.read.parquet(table_path).select(*CANONICAL_LOGS.fieldNames())


def job_folder(base: str, name: str) -> dict[str, str]:
    """Table and checkpoint paths of one streaming job under ``base``."""
    root = os.path.join(base, name)
    return {"table": os.path.join(root, "table"), "checkpoint": os.path.join(root, "checkpoint")}

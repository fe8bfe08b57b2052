"""Live incident counts per site and risk band, fed by the incidents that detection emits.

The incidents table is read as a stream itself. Spark keeps the running counts in
its state store and records which files it has counted in the checkpoint, so an
incident counts once however often the job stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchpost.streaming.detection import DetectionJob
from watchpost.streaming.ingest import read_if_present

BOARD = "incident_counts"
COUNT_COLUMNS = ["site_id", "risk_band", "n_incidents"]


def start_incident_counts(spark: SparkSession, job: DetectionJob, available_now: bool = True) -> StreamingQuery:
    """Start counting the incidents of ``job``, which must have taken in its first batch."""
    # Files that waited through a long stop are counted too.
    emitted = (spark.readStream.schema("site_id string, risk_band string").option("maxFileAge", "36500d")
               .parquet(job.path("incidents")))
    counts = emitted.groupBy("site_id", "risk_band").agg(F.count(F.lit(1)).alias("n_incidents"))

    def publish(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("append").parquet(os.path.join(job.path(BOARD), f"batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", job.path(f"{BOARD}_checkpoint")).queryName(BOARD))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_incident_counts(spark: SparkSession, job: DetectionJob) -> DataFrame:
    """The latest counts: one row per site and band with incidents; no site is a value of its own.

    A batch that was published again after a crash holds the same rows twice.
    """
    board = read_if_present(spark, job.path(BOARD))
    if board is None:
        return spark.createDataFrame([], "site_id string, risk_band string, n_incidents long")
    [[latest]] = board.agg(F.max("batch_id")).collect()
    return board.filter(F.col("batch_id") == latest).select(*COUNT_COLUMNS).distinct()

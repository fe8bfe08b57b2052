"""Repair of streamed incidents: what late data would have changed, and the corrected table.

Detection ignores rows that arrive too late. A repair compares its incidents with
those found in the whole feeds. Corrections are appended beside the streamed
incidents, whose files stay as they are, and every reader of the job's incidents
sees the corrected ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.operators import incidents as I
from watchpost.session import materialize
from watchpost.streaming import detection as SD

EVIDENCE = ["rule", "linked_event_ids", "linked_log_ids"]
COMPARED = ["incident_type", "site_id", "zone_id", "incident_start", "incident_end", "risk_score", "risk_band"]


def recount(events: DataFrame, logs: DataFrame, zones: DataFrame) -> DataFrame:
    """Incidents in whole canonical feeds, late rows and re-delivered copies included."""
    return I.score_candidates(I.find_candidates(events, logs, zones)).select(*EVIDENCE, *COMPARED)


def incident_differences(true: DataFrame, streamed: DataFrame) -> DataFrame:
    """One row per incident that is ``added``, ``withdrawn`` or ``changed`` in ``true``.

    Incidents are the same when rule and evidence are. The columns are those of
    the true incident, or of the streamed one where it is withdrawn.
    """
    sides = [df.select(*EVIDENCE, F.struct(*COMPARED).alias(name)) for df, name in ((true, "_true"), (streamed, "_streamed"))]
    change = (F.when(F.col("_streamed").isNull(), "added").when(F.col("_true").isNull(), "withdrawn")
               .when(~F.col("_true").eqNullSafe(F.col("_streamed")), "changed"))
    return (sides[0].join(sides[1], EVIDENCE, "full").withColumn("change", change).filter(F.col("change").isNotNull())
            .withColumn("_row", F.coalesce("_true", "_streamed")).select(*EVIDENCE, "change", "_row.*"))


def repair_incidents(job: SD.DetectionJob, true: DataFrame) -> DataFrame:
    """Make the job's incidents equal to ``true`` and return the differences.

    A repair that is run again finds nothing left to correct.
    """
    spark = true.sparkSession
    found = materialize(incident_differences(true, SD.read_incidents(spark, job)))
    if not found.isEmpty():
        earlier = SD.read_corrections(spark, job)
        number = 0 if earlier is None else earlier.agg(F.max("repair")).first()[0] + 1
        withdrawn = F.col("change") == "withdrawn"
        # Evidence in another order has the same id: the true incident then stands for the withdrawn one.
        rows = (found.select(SD.incident_key_id().alias("incident_id"), *SD.OUTPUT_COLUMNS[1:], withdrawn.alias("withdrawn"))
                .groupBy("incident_id").agg(F.min_by(F.struct(*SD.OUTPUT_COLUMNS[1:], "withdrawn"), "withdrawn").alias("_row"))
                .select("incident_id", "_row.*", F.lit(number).alias("repair")))
        rows.write.mode("append").parquet(job.path(SD.CORRECTIONS))
    return found

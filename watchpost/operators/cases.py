"""Incidents grouped for people: cases per zone and counts per site and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions.columns import MINUTE_US
from watchpost.operators.temporal import bucket_of

BANDS = ("critical", "high", "medium", "low")


def incident_cases(incidents: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Incidents of a zone that follow each other within ``gap_minutes``, as one case.

    Incidents that start in the same slot of that length always share a case.
    Slots are therefore combined first, and the ordered pass over a zone sees at
    most one row per slot, however many incidents the zone has.
    """
    gap = gap_minutes * MINUTE_US
    start, end = F.unix_micros("incident_start"), F.unix_micros("incident_end")
    placed = incidents.withColumn("slot", bucket_of(start, gap))
    slots = placed.groupBy("zone_id", "slot").agg(F.min(start).alias("first"), F.max(end).alias("last"))
    in_order = Window.partitionBy("zone_id").orderBy("slot")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= F.col("before") + gap, 0).otherwise(1)
    cases = (slots.withColumn("before", before).withColumn("opens", opens)
             .select("zone_id", "slot", F.sum("opens").over(in_order).alias("case")))
    return (placed.join(cases, ["zone_id", "slot"]).groupBy("zone_id", "case")
            .agg(F.min("incident_start").alias("case_start"), F.max("incident_end").alias("case_end"),
                 F.count(F.lit(1)).alias("n_incidents"), F.sort_array(F.collect_set("rule")).alias("rules"),
                 F.sort_array(F.collect_list("incident_id")).alias("incident_ids"),
                 F.max("risk_score").alias("top_risk_score"),
                 F.max_by("risk_band", "risk_score").alias("top_risk_band"))
            .drop("case"))


def incidents_per_site_hour(incidents: DataFrame) -> DataFrame:
    """Incidents per site, rule and hour of their start, also by risk band."""
    return (incidents.groupBy("site_id", "rule", F.date_trunc("hour", "incident_start").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 *[F.count_if(F.col("risk_band") == band).alias(f"n_{band}") for band in BANDS]))

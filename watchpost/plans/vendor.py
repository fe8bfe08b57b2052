"""Vendor upload jobs: adapt exports, report rejects, profile values, build incidents."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.operators import incidents as I
from watchpost.operators import vendor as V
from watchpost.sources.tables import read_table, write_table

UPLOAD_EXTRA_COLUMNS = ["upload_id", "cam_fw"]


def _validated_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_vendor_events(read_table(spark, data_dir, "vendor_camera"))


def vendor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows of the vendor camera export as canonical events."""
    kept = V.kept_rows(_validated_camera(spark, data_dir))
    return kept.select(*V.EVENT_OUTPUT, *[c for c in UPLOAD_EXTRA_COLUMNS if c in kept.columns])


def vendor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.reject_report(_validated_camera(spark, data_dir))


def vendor_kind_values(spark: SparkSession, data_dir: str, column: str = "kind") -> DataFrame:
    return V.enum_profile(spark.read.parquet(os.path.join(data_dir, "vendor_camera.parquet")),
                          column)


def badge_upload_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the badge exports with its status, and its values where it is kept."""
    checked = V.check_reasoned_access(read_table(spark, data_dir, "vendor_badge"))
    kept = F.when(F.col("status") == "kept", F.col("log"))
    return checked.select("upload_id", "record_no", "status", kept.alias("log")).select(
        "upload_id", "record_no", "status", "log.*")


def run_badge_upload(upload: DataFrame, out_dir: str) -> DataFrame:
    """Write good records as access logs and bad ones, as delivered, to quarantine; return the report.

    Copies of a record share a ``log_id``, so they count as one log later on.
    """
    checked = V.check_reasoned_access(upload)
    log_id = F.concat_ws("-", F.lit("VLG"), "upload_id", F.col("record_no").cast("string"))
    write_table(checked.filter("status = 'kept'").select(log_id.alias("log_id"), "log.*"), os.path.join(out_dir, "access_logs"))
    write_table(checked.filter("status != 'kept'").select("status", "cells.*"), os.path.join(out_dir, "quarantine"))
    return V.status_report(checked)


def adapt_upload(df: DataFrame, validate, out_dir: str | None = None,
                 value_reason: str = "bad_value_event_type") -> tuple[DataFrame, DataFrame]:
    """Validate one upload: kept rows and counts by reason. An upload with no
    columns or no rows gives no rows and an ``empty`` reason; rejected rows are
    written as delivered, with their reason, when ``out_dir`` is given."""
    spark = df.sparkSession
    if not df.columns or df.limit(1).count() == 0:
        return None, V.empty_upload_counts(spark)
    validated = validate(df)
    if out_dir:
        write_table(V.rejected_rows(validated), os.path.join(out_dir, "rejected"))
        write_table(V.reject_report(validated, value_reason=value_reason), os.path.join(out_dir, "reject_report"))
    return V.kept_rows(validated), V.reason_counts(validated)


def incidents_from_uploads(events: DataFrame | None, logs: DataFrame | None, zones: DataFrame,
                           created_at: dt.datetime) -> DataFrame:
    """Incidents built from adapted uploads exactly as from canonical feeds."""
    spark = zones.sparkSession
    if events is None:
        events = spark.createDataFrame([], ", ".join(
            ["event_id string", "site_id string", "zone_id string", "device_id string",
             "event_timestamp timestamp", "event_type string", "confidence_score double",
             "anomaly boolean", "description string"]))
    if logs is None:
        logs = spark.createDataFrame([], "log_id string, site_id string, zone_id string, "
                                         "log_timestamp timestamp, user_id string, "
                                         "access_result string, reason string")
    incidents = I.build_incidents(events, logs, zones, created_at)
    return incidents.select(
        "incident_id", "rule", "site_id", "zone_id", "incident_start", "incident_end",
        "incident_type", "risk_score", "risk_band",
        F.size("linked_event_ids").cast("int").alias("n_linked_events"),
        F.size("linked_log_ids").cast("int").alias("n_linked_logs"))


def run_upload_to_incidents(camera_upload: DataFrame, badge_upload: DataFrame,
                            zones: DataFrame, out_dir: str,
                            created_at: dt.datetime | None = None) -> DataFrame:
    """Upload job: adapt both exports, write incidents to ``out_dir`` and return
    combined kept and rejected counts of both uploads."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc)
    events, ev_counts = adapt_upload(camera_upload, V.validate_vendor_events,
                                     os.path.join(out_dir, "camera"))
    logs, lg_counts = adapt_upload(badge_upload, V.validate_vendor_access,
                                   os.path.join(out_dir, "badge"), "bad_value_access_result")
    ev = events.select(*V.EVENT_OUTPUT) if events is not None else None
    lg = logs.select(*V.ACCESS_OUTPUT) if logs is not None else None
    write_table(incidents_from_uploads(ev, lg, zones, created_at),
                os.path.join(out_dir, "incidents"))
    combined = (ev_counts.withColumn("upload", F.lit("camera"))
                .unionByName(lg_counts.withColumn("upload", F.lit("badge"))))
    return combined.select("upload", "reason", "n")

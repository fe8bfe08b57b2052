"""Raw camera and badge feeds to canonical events and access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.functions.columns import at_least, clean_zone, lookup
from watchpost.sources.tables import require_columns

# Raw camera event types recoded to canonical ones; other values pass unchanged.
EVENT_TYPE_RECODE = {
    "intrusion": "anomaly",
    "normal_motion": "person_detected",
    "loitering": "person_detected",
    "object_left": "person_detected",
    "tailgating": "person_detected",
}
# Raw badge outcomes recoded to access results; anything else becomes invalid.
OUTCOME_RECODE = {
    "granted": "granted",
    "denied": "denied",
    "invalid_credential": "invalid",
    "tailgated": "tailgate",
}
# Reason derived from each access result.
REASON_OF_RESULT = {
    "granted": "ok",
    "denied": "revoked",
    "invalid": "unknown_badge",
    "tailgate": "forced_door",
}
# Sentinel rows dropped from the badge feed.
SENTINEL_OUTCOME = "??unknown??"
SENTINEL_USER = "USR-0000"
LOITERING_ANOMALY_CONFIDENCE = 0.80

RAW_EVENT_COLUMNS = ["event_id", "event_timestamp", "site_id", "zone_id", "device_id",
                     "event_type", "confidence_score"]
RAW_LOG_COLUMNS = ["log_id", "log_timestamp", "site_id", "zone_id", "device_id",
                   "user_id", "outcome"]


def event_description(device, event_type, zone) -> F.Column:
    """``Camera <device> detected <type with spaces> in <zone>.``; null if a part is null."""
    return F.concat(F.lit("Camera "), device, F.lit(" detected "),
                    F.regexp_replace(event_type, "_", " "), F.lit(" in "), zone, F.lit("."))


def canonical_events(raw: DataFrame) -> DataFrame:
    """Camera feed to canonical events, one row per distinct ``event_id``.

    Zones are stripped and upper-cased, types recoded, the anomaly flag set for
    anomalies and for confident loitering, and a description added. No row is
    dropped apart from re-delivered copies of an event.
    """
    return canonical_event_rows(raw).dropDuplicates(["event_id"])


def canonical_event_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-wise part of :func:`canonical_events`: every input row, copies
    included, so that it also applies to a stream. ``keep`` names extra input
    columns carried through."""
    require_columns(raw, RAW_EVENT_COLUMNS, "camera feed")
    raw_type = F.col("event_type")
    recoded = lookup(EVENT_TYPE_RECODE, raw_type)
    zone = clean_zone("zone_id")
    anomaly = (F.coalesce(recoded == "anomaly", F.lit(False))
               | (F.coalesce(raw_type == "loitering", F.lit(False))
                  & at_least("confidence_score", LOITERING_ANOMALY_CONFIDENCE)))
    events = raw.select(
        "event_id", "site_id", zone.alias("zone_id"), "device_id", "event_timestamp",
        recoded.alias("event_type"), "confidence_score", anomaly.alias("anomaly"), *keep)
    return events.withColumn(
        "description", event_description(F.col("device_id"), F.col("event_type"),
                                         F.col("zone_id")))


def is_sentinel_log() -> F.Column:
    """Exact sentinel outcome or user; nulls alone are not sentinels."""
    return (F.col("outcome").eqNullSafe(SENTINEL_OUTCOME)
            | F.col("user_id").eqNullSafe(SENTINEL_USER))


def canonical_logs(raw: DataFrame) -> DataFrame:
    """Badge feed to canonical access logs, one row per surviving ``log_id``.

    Sentinel rows are dropped, zones cleaned, outcomes recoded (unknown values,
    null and case variants become ``invalid``) and the reason derived.
    """
    return canonical_log_rows(raw).dropDuplicates(["log_id"])


def canonical_log_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-wise part of :func:`canonical_logs`: sentinels dropped, copies kept,
    so that it also applies to a stream. ``keep`` names extra input columns
    carried through."""
    require_columns(raw, RAW_LOG_COLUMNS, "badge feed")
    result = lookup(OUTCOME_RECODE, F.col("outcome"), default=F.lit("invalid"))
    logs = (raw.filter(~is_sentinel_log())
               .select("log_id", "site_id", clean_zone("zone_id").alias("zone_id"),
                       "device_id", "log_timestamp", "user_id",
                       result.alias("access_result"), *keep))
    return logs.withColumn("reason", lookup(REASON_OF_RESULT, F.col("access_result")))


def sentinel_drop_count(raw: DataFrame) -> DataFrame:
    """One row: distinct log ids all of whose rows are sentinel rows."""
    per_id = raw.groupBy("log_id").agg(F.bool_and(is_sentinel_log()).alias("all_dropped"))
    return per_id.agg(F.count_if("all_dropped").alias("n_sentinel_dropped"))

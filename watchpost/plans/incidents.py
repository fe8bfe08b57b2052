"""Feeds-to-incidents jobs: canonical feeds, detection, dedup, scoring, incidents."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchpost.operators import detect as D
from watchpost.operators import incidents as I
from watchpost.operators.normalize import (canonical_event_rows, canonical_events, canonical_log_rows,
                                           canonical_logs, is_sentinel_log)
from watchpost.schemas import CANDIDATE_COLUMNS
from watchpost.sources.tables import read_table, table_path, write_csv_mirror, write_table

# Run time stamped on incidents built by the registered queries, so that
# repeated runs over the same tables give identical rows.
PINNED_RUN_TIME = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_events(read_table(spark, data_dir, "camera_feed"))


def logs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_logs(read_table(spark, data_dir, "badge_swipes"))


def zones_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def feed_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Canonical rows of both feeds, re-delivered copies included."""
    return (canonical_event_rows(read_table(spark, data_dir, "camera_feed")),
            canonical_log_rows(read_table(spark, data_dir, "badge_swipes")))


def canonical_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera feed as canonical surveillance events."""
    return events_of(spark, data_dir)


def canonical_logs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badge feed as canonical access logs, sentinels dropped."""
    return logs_of(spark, data_dir)


def _rule_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The few rows that the rules look at; copies are removed after the filter, not over whole feeds."""
    return I.relevant_rows(*feed_rows(spark, data_dir))


def intrusion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = _rule_inputs(spark, data_dir)
    return D.public(D.detect_intrusion(events, zones_of(spark, data_dir)))


def repeated_denial_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, logs = _rule_inputs(spark, data_dir)
    return D.public(D.detect_repeated_denials(logs))


def repeated_denials_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    _, logs = _rule_inputs(spark, data_dir)
    return D.repeated_denials_by_day(logs)


def cross_anomaly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.public(D.detect_cross_anomaly(*_rule_inputs(spark, data_dir)))


def tailgate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, logs = _rule_inputs(spark, data_dir)
    return D.public(D.detect_tailgate_door(logs))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.find_candidates(*feed_rows(spark, data_dir), zones_of(spark, data_dir))


def deduplicated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduped(spark, data_dir).select(*CANDIDATE_COLUMNS)


def scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = I.score_candidates(_deduped(spark, data_dir))
    return scored.select("rule", "linked_event_ids", "linked_log_ids", "risk_score",
                         "risk_band", "human_review_required")


def incidents_table(spark: SparkSession, data_dir: str,
                    created_at: dt.datetime = PINNED_RUN_TIME) -> DataFrame:
    """The flagship plan: raw feeds to numbered, risk-scored incidents."""
    return I.build_incidents(*feed_rows(spark, data_dir), zones_of(spark, data_dir), created_at)


def write_canonical_logs(feed: DataFrame, path: str) -> dict[str, int]:
    """Write the badge feed as canonical logs; ``rows_read`` and ``sentinels_dropped`` come from the same pass.

    Both count rows as delivered, copies included.
    """
    seen = Observation("badge feed")
    write_table(canonical_logs(feed.observe(seen, F.count(F.lit(1)).alias("rows_read"),
                                            F.count_if(is_sentinel_log()).alias("sentinels_dropped"))), path)
    return seen.get


def run_feeds_to_incidents(spark: SparkSession, data_dir: str, out_dir: str,
                           created_at: dt.datetime | None = None) -> dict[str, str]:
    """Batch job: write canonical events and logs, overwrite the incidents table
    and its CSV mirror under ``out_dir``, building incidents from the written
    canonical tables, and a one-row table of what was dropped from the badge
    feed. Returns the paths written."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc)
    paths = {name: os.path.join(out_dir, name) for name in
             ("canonical_events", "canonical_logs", "badge_feed_counts", "incidents", "incidents_csv")}
    write_table(events_of(spark, data_dir), paths["canonical_events"])
    counts = write_canonical_logs(read_table(spark, data_dir, "badge_swipes"), paths["canonical_logs"])
    write_table(spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()]),
                paths["badge_feed_counts"])
    events = spark.read.parquet(paths["canonical_events"])
    logs = spark.read.parquet(paths["canonical_logs"])
    incidents = I.build_incidents(events, logs, zones_of(spark, data_dir), created_at)
    write_table(incidents, paths["incidents"])
    write_csv_mirror(spark.read.parquet(paths["incidents"]), paths["incidents_csv"])
    return paths


# Incidents already built in this application, by input folder and version.
_BUILT: dict[tuple, DataFrame] = {}
INCIDENT_INPUTS = ("camera_feed", "badge_swipes", "zones")


def input_version(data_dir: str, names=INCIDENT_INPUTS) -> tuple | None:
    """Size and modification time of every file of the named input tables;
    None when they are not on a local file system (then nothing is reused)."""
    version = []
    for name in names:
        path = table_path(data_dir, name)
        if "://" in path or not os.path.exists(path):
            return None
        files = [path] if os.path.isfile(path) else sorted(
            os.path.join(root, f) for root, _, names in os.walk(path) for f in names)
        for f in files:
            st = os.stat(f)
            version.append((f, st.st_size, st.st_mtime_ns))
    return tuple(version)


def incidents_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents for downstream jobs (lookups, queues, triage plans, summaries).

    Building them ends in a reliable checkpoint (the numbering), so the built
    DataFrame is cheap to read again; it is reused within one application
    while the input files are unchanged, as a written incidents table would
    be, instead of re-running detection for every downstream job.
    """
    version = input_version(data_dir)
    if version is None:
        return incidents_table(spark, data_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), version)
    if key not in _BUILT:
        _BUILT[key] = incidents_table(spark, data_dir)
    return _BUILT[key]

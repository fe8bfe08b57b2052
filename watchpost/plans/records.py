"""Audit-log and analyst-history jobs."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.operators import audit as AU
from watchpost.operators import history as H
from watchpost.operators import policy as PO
from watchpost.operators import triage as TR
from watchpost.session import materialize
from watchpost.sources.tables import read_table, write_table
from watchpost.streaming.ingest import read_if_present

# Retention periods in days per table, and the default evaluation time.
RETENTION_DAYS = {"badge_swipes": 90, "camera_feed": 180, "audit_lines": 365,
                  "turn_history": 30}
DEFAULT_AS_OF = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
# Run time stamped on records sealed by the registered query.
PINNED_SEAL_TIME = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
HISTORY_OWNER = "ANL-000001"


def audit_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.read_audit_lines(read_table(spark, data_dir, "audit_lines"))


def chain_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.verify_chains(read_table(spark, data_dir, "audit_lines"))


def audit_records_trail(spark: SparkSession, data_dir: str, chain_ids=None,
                        kind: str | None = None) -> DataFrame:
    return AU.audit_trail(read_table(spark, data_dir, "audit_lines"), chain_ids, kind)


def sealed_triage_records(spark: SparkSession, data_dir: str,
                          sealed_at: dt.datetime = PINNED_SEAL_TIME) -> DataFrame:
    """Seal the audit records of a governed triage run onto the stored chains."""
    actions = read_table(spark, data_dir, "proposed_actions")
    rules = read_table(spark, data_dir, "action_rules")
    approvals = read_table(spark, data_dir, "approvals")
    verdicts = materialize(PO.evaluate_policy(actions, rules))
    decisions = TR.apply_approvals(verdicts, approvals)
    events = TR.audit_events(TR.triage_outcomes(verdicts, decisions), decisions)
    records = AU.new_records(events, verdicts, decisions, sealed_at)
    return AU.seal_records(records, read_table(spark, data_dir, "audit_lines"))


def redacted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.redact_history(read_table(spark, data_dir, "turn_history"))


def recent_history(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return H.recent_entries(read_table(spark, data_dir, "turn_history"), n)


def owner_turn_history(spark: SparkSession, data_dir: str, keys: DataFrame | None = None
                       ) -> DataFrame:
    history = read_table(spark, data_dir, "turn_history")
    if keys is None:
        keys = history.filter(F.col("user_id") == HISTORY_OWNER).select("user_id", "turn_id")
    return H.turn_entries(history, keys)


def retention_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     days: dict[str, int] | None = None) -> DataFrame:
    """Rows each table would lose under its retention period, and rows kept."""
    marked = retention_marked(spark, data_dir, as_of, days)
    return reduce(DataFrame.unionByName,
                  [H.retention_counts(name, df) for name, df in marked.items()])


def retention_marked(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                     days: dict[str, int] | None = None) -> dict[str, DataFrame]:
    days = {**RETENTION_DAYS, **(days or {})}
    swipes = spark.read.parquet(os.path.join(data_dir, "badge_swipes.parquet"))
    camera = spark.read.parquet(os.path.join(data_dir, "camera_feed.parquet"))
    audit = spark.read.parquet(os.path.join(data_dir, "audit_lines.parquet"))
    history = spark.read.parquet(os.path.join(data_dir, "turn_history.parquet"))
    audit_marked = H.retention_split(
        AU.read_audit_lines(audit.select("chain_id", "line")), F.col("ts"), as_of,
        days["audit_lines"]).select("chain_id", "line", "_expired")
    return {
        "badge_swipes": H.retention_split(swipes, F.col("log_timestamp"), as_of,
                                          days["badge_swipes"]),
        "camera_feed": H.retention_split(camera, F.col("event_timestamp"), as_of,
                                         days["camera_feed"]),
        "audit_lines": audit_marked,
        "turn_history": H.retention_split(history, F.col("ts"), as_of, days["turn_history"]),
    }


def run_retention(spark: SparkSession, data_dir: str, out_dir: str,
                  as_of: dt.datetime = DEFAULT_AS_OF,
                  days: dict[str, int] | None = None) -> DataFrame:
    """Rewrite each table under ``out_dir`` without its expired rows; return counts."""
    marked = retention_marked(spark, data_dir, as_of, days)
    for name, df in marked.items():
        write_table(df.filter(~F.col("_expired")).drop("_expired"),
                    os.path.join(out_dir, f"{name}.parquet"))
    return retention_report(spark, data_dir, as_of, days)


def append_history(spark: SparkSession, store_path: str, entries: DataFrame) -> DataFrame:
    """Append entries to the history table at ``store_path``; returns the rows appended.

    The last number of every turn is kept in a table beside the store, so an append
    never reads stored entries, and numbers go on after old entries have expired.
    Numbers are recorded before the entries: a job that breaks off in between leaves
    a gap in a turn's numbers, never the same number twice.
    """
    numbers_path = store_path.rstrip("/") + "_last_numbers"

    def record(rows: DataFrame) -> None:
        last = rows.groupBy("user_id", "turn_id").agg(F.max("seq").alias("seq"))
        last.write.mode("append").parquet(numbers_path)

    numbers = read_if_present(spark, numbers_path)
    if numbers is None:
        stored = read_if_present(spark, store_path)
        if stored is not None:
            record(stored)
            numbers = spark.read.parquet(numbers_path)
        else:
            numbers = spark.createDataFrame([], "user_id string, turn_id string, seq int")
    new = materialize(H.number_new_entries(numbers, entries))
    record(new)
    new.write.mode("append").parquet(store_path)
    return new

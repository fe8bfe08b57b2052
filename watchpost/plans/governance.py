"""Governed triage jobs over proposed actions, rules and recorded approvals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.operators import audit as AU
from watchpost.operators import policy as PO
from watchpost.operators import triage as TR
from watchpost.plans.records import append_history
from watchpost.session import materialize
from watchpost.sources.tables import append_json_lines, read_json_lines, read_table
from watchpost.streaming.ingest import read_if_present

# Approvals from this time on are those that arrive after the first run.
RESUME_CUTOFF = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "proposed_actions"),
            read_table(spark, data_dir, "action_rules"),
            read_table(spark, data_dir, "approvals"))


def _verdicts(spark, data_dir):
    actions, rules, _ = _inputs(spark, data_dir)
    return PO.evaluate_policy(actions, rules)


def constraint_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    actions, rules, _ = _inputs(spark, data_dir)
    return PO.evaluate_constraints(actions, rules)


def policy_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _verdicts(spark, data_dir).select(*PO.VERDICT_COLUMNS)


def approval_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, approvals = _inputs(spark, data_dir)
    return TR.apply_approvals(_verdicts(spark, data_dir), approvals)


def _outcomes(spark, data_dir):
    _, _, approvals = _inputs(spark, data_dir)
    verdicts = _verdicts(spark, data_dir)
    decisions = TR.apply_approvals(verdicts, approvals)
    return TR.triage_outcomes(verdicts, decisions), decisions


def step_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, _ = _outcomes(spark, data_dir)
    return outcomes.select("turn_id", "step_index", "action", "outcome", "turn_status")


def cleared_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, _ = _outcomes(spark, data_dir)
    return TR.escalation_records(outcomes)


def governed_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, _ = _outcomes(spark, data_dir)
    return TR.turn_summary(outcomes, TR.escalation_records(outcomes))


def triage_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, decisions = _outcomes(spark, data_dir)
    return TR.audit_events(outcomes, decisions)


def resumed_turns(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RESUME_CUTOFF) -> DataFrame:
    """What a second run does with the turns that a run with the approvals before ``cutoff`` left pending."""
    actions, rules, approvals = _inputs(spark, data_dir)
    verdicts = materialize(PO.evaluate_policy(actions, rules))
    early = TR.apply_approvals(verdicts, approvals.filter(F.col("decided_at") < F.lit(cutoff)))
    first = materialize(TR.triage_outcomes(verdicts, early))
    latest = TR.apply_approvals(verdicts, approvals)
    decisions = TR.keep_settled(latest, TR.settled_decisions(first, early))
    second = TR.triage_outcomes(verdicts, decisions)

    def records(outcomes, decided, name):
        return TR.audit_events(outcomes, decided).groupBy("turn_id").agg(F.count(F.lit(1)).alias(name))

    waiting = first.filter(F.col("outcome") == "pending").select("turn_id", "step_index")
    return (waiting.join(latest.select("turn_id", "step_index", "decision"), ["turn_id", "step_index"])
                   .join(second.select("turn_id", "step_index", "turn_status"), ["turn_id", "step_index"])
                   .join(records(first, early, "_before"), "turn_id")
                   .join(records(second, decisions, "_after"), "turn_id")
                   .select("turn_id", "step_index", "decision", "turn_status",
                           (F.col("_after") - F.col("_before")).alias("n_new_records")))


def run_governed_triage(spark: SparkSession, data_dir: str, out_dir: str, run_at: dt.datetime,
                        approvals: DataFrame | None = None) -> DataFrame:
    """Triage all turns and record what is new since the last run; returns one row per turn.

    Appends to four stores in ``out_dir``: ``decisions`` that steps were settled
    by, the hash-chained ``audit_log``, ``escalations``, and a redacted recap of
    each finished turn in ``history``. Each store gets only what it lacks, so a
    later run resumes pending turns, and a run that broke off can be repeated.
    """
    actions, rules, recorded = _inputs(spark, data_dir)
    paths = {name: os.path.join(out_dir, name) for name in ("decisions", "audit_log", "escalations", "history")}
    verdicts = materialize(PO.evaluate_policy(actions, rules))
    decisions = TR.apply_approvals(verdicts, recorded if approvals is None else approvals)
    settled = read_if_present(spark, paths["decisions"])
    if settled is not None:
        decisions = TR.keep_settled(decisions, settled)
    decisions = materialize(decisions)
    outcomes = materialize(TR.triage_outcomes(verdicts, decisions))
    _append_missing(spark, TR.settled_decisions(outcomes, decisions), paths["decisions"], ["turn_id", "step_index"])

    records = AU.new_records(TR.audit_events(outcomes, decisions), verdicts, decisions, run_at)
    log = None
    if settled is not None:  # an earlier run has begun, though its log may be missing
        log = _audit_log(spark, paths["audit_log"])
    if log is not None:
        stored = log.groupBy("chain_id").agg(F.count(F.lit(1)).alias("_stored"))
        records = (records.join(stored, "chain_id", "left")
                          .filter(F.col("_order") >= F.coalesce("_stored", F.lit(0))).drop("_stored"))
    append_json_lines(materialize(AU.seal_records(records, log)), paths["audit_log"])

    escalations = materialize(TR.escalation_records(outcomes))
    _append_missing(spark, escalations, paths["escalations"], ["turn_id", "step_index"])
    analysts = actions.groupBy("turn_id").agg(F.min("analyst_id").alias("user_id"))
    recaps = TR.turn_recaps(outcomes, analysts).withColumn("ts", F.lit(run_at).cast("timestamp"))
    history = read_if_present(spark, paths["history"])
    if history is not None:
        recaps = recaps.join(history.filter(F.col("kind") == "recap"), ["user_id", "turn_id"], "left_anti")
    append_history(spark, paths["history"], materialize(recaps))
    return TR.turn_summary(outcomes, escalations)


def _append_missing(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    stored = read_if_present(spark, path)
    new = rows if stored is None else materialize(rows.join(stored, keys, "left_anti").select(*rows.columns))
    new.write.mode("append").parquet(path)


def _audit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored audit log; None before its first record."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return materialize(read_json_lines(spark, path))

"""Governed triage over tables of proposed steps: approvals, ordered outcomes,
escalation records, per-turn summaries and the audit records they produce.

A turn's steps run in ``step_index`` order; the first block or pending
approval stops the turn. This is a running max over a window partitioned by
turn, so turns are independent and a busy analyst spreads over many turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions import jsonvals as J
from watchpost.functions.columns import risk_band
from watchpost.functions.redact import redact

ESCALATE_ACTION = "incident.escalate"
ESCALATION_RECORD_ACTION = "page_duty_manager"
ESCALATION_MIN_SCORE = 80


def latest_decisions(approvals: DataFrame) -> DataFrame:
    """The latest decision per step; at equal times a denial beats undecided,
    and undecided beats a grant."""
    caution = (F.when(F.col("granted") == F.lit(False), 2)
                .when(F.col("granted").isNull(), 1).otherwise(0))
    return (approvals.groupBy("turn_id", "step_index")
                     .agg(F.max_by(F.struct("granted", "approver", "decided_at"),
                                   F.struct("decided_at", caution)).alias("_d"))
                     .select("turn_id", "step_index", "_d.granted", "_d.approver",
                             "_d.decided_at"))


def apply_approvals(verdicts: DataFrame, approvals: DataFrame) -> DataFrame:
    """Decision (granted, denied or pending) for every step routed to a human.

    Only an explicit grant lets the action run; no decision means pending.
    """
    needs = verdicts.filter(F.col("route") == "require_human")
    joined = needs.join(latest_decisions(approvals), ["turn_id", "step_index"], "left")
    decision = (F.when(F.col("granted") == F.lit(True), "granted")
                 .when(F.col("granted") == F.lit(False), "denied").otherwise("pending"))
    return joined.select("turn_id", "step_index", "action", decision.alias("decision"),
                         "approver", "decided_at")


def settled_decisions(outcomes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Human decisions that a run acted on: those of steps that it reached."""
    reached = outcomes.filter(F.col("outcome").isin("run", "denied")).select("turn_id", "step_index")
    return (decisions.filter(F.col("decision") != "pending")
                     .join(reached, ["turn_id", "step_index"], "left_semi"))


def keep_settled(decisions: DataFrame, settled: DataFrame) -> DataFrame:
    """``decisions``, except that steps settled by an earlier run keep that run's decision."""
    fields = F.struct("decision", "approver", "decided_at")
    before = settled.select("turn_id", "step_index", fields.alias("_before"))
    return (decisions.join(before, ["turn_id", "step_index"], "left")
                     .select("turn_id", "step_index", "action", F.coalesce("_before", fields).alias("_d"))
                     .select("turn_id", "step_index", "action", "_d.*"))


def turn_recaps(outcomes: DataFrame, analysts: DataFrame) -> DataFrame:
    """History entries (without time and number) of finished turns: status and outcome of each step, redacted.

    ``analysts`` holds the ``user_id`` of each turn.
    """
    step = F.struct("step_index", F.concat_ws(": ", "action", "outcome").alias("text"))
    recaps = (outcomes.filter(F.col("turn_status") != "pending").groupBy("turn_id", "turn_status")
                      .agg(F.sort_array(F.collect_list(step)).alias("_steps")))
    text = F.concat(F.lit("Triage "), "turn_status", F.lit(". "), F.array_join("_steps.text", "; "))
    return recaps.join(analysts, "turn_id").select(
        "user_id", "turn_id", F.lit("recap").alias("kind"), redact(text).alias("content"))


def triage_outcomes(verdicts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Outcome of every step (run, blocked, denied, pending, not_reached) and
    each turn's status (blocked, pending or done)."""
    d = decisions.select("turn_id", "step_index", "decision")
    steps = verdicts.join(d, ["turn_id", "step_index"], "left")
    base = (F.when(F.col("route") == "allow", "run")
             .when(F.col("route") == "block", "blocked")
             .when(F.col("decision") == "granted", "run")
             .when(F.col("decision") == "denied", "denied").otherwise("pending"))
    stops = F.when(base.isin("blocked", "pending"), 1).otherwise(0)
    before = (Window.partitionBy("turn_id").orderBy("step_index")
                    .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("turn_id")
    staged = (steps.withColumn("_base", base)
                   .withColumn("_stopped", F.coalesce(F.max(stops).over(before), F.lit(0)))
                   .withColumn("outcome", F.when(F.col("_stopped") == 1, "not_reached")
                               .otherwise(F.col("_base"))))
    def has(o):
        return F.max(F.when(F.col("outcome") == o, 1).otherwise(0)).over(whole)
    status = (F.when(has("blocked") == 1, "blocked").when(has("pending") == 1, "pending")
               .otherwise("done"))
    return staged.select("turn_id", "step_index", "action", "outcome",
                         status.alias("turn_status"), "route", "args")


def escalation_records(outcomes: DataFrame) -> DataFrame:
    """Escalations that ran: a record to page the duty manager, nobody is paged."""
    ran = outcomes.filter((F.col("action") == ESCALATE_ACTION) & (F.col("outcome") == "run"))
    args = J.json_object(F.col("args"))
    score = F.try_variant_get(F.element_at(args, "risk_band_score"), "$", "int")
    return ran.select(
        "turn_id", "step_index",
        J.as_text(F.element_at(args, "incident_id")).alias("incident_id"),
        score.alias("risk_band_score"), risk_band(score).alias("risk_band"),
        (score >= ESCALATION_MIN_SCORE).alias("escalated"),
        F.lit(ESCALATION_RECORD_ACTION).alias("action"))


def turn_summary(outcomes: DataFrame, escalations: DataFrame) -> DataFrame:
    """One row per turn: status, step counts by outcome, escalated flag."""
    counts = outcomes.groupBy("turn_id").agg(
        F.first("turn_status").alias("turn_status"),
        F.count(F.lit(1)).cast("int").alias("n_steps"),
        *[F.count_if(F.col("outcome") == o).cast("int").alias(f"n_{o}")
          for o in ("run", "blocked", "denied", "pending")])
    esc = escalations.groupBy("turn_id").agg(F.bool_or("escalated").alias("_e"))
    return (counts.join(esc, "turn_id", "left")
                  .select("turn_id", "turn_status", "n_steps", "n_run", "n_blocked",
                          "n_denied", "n_pending",
                          F.coalesce("_e", F.lit(False)).alias("escalated")))


def audit_events(outcomes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Audit records per turn in order: a decision per reached step, a
    human_approval when a decision was recorded, then a call when it ran or a
    block when it was blocked. ``seq`` numbers a turn's records from 0."""
    d = decisions.select("turn_id", "step_index", "decision")
    reached = outcomes.filter(F.col("outcome") != "not_reached").join(
        d, ["turn_id", "step_index"], "left")
    approval = (F.col("route") == "require_human") & F.col("decision").isin("granted", "denied")
    kinds = F.array_compact(F.array(
        F.lit("decision"), F.when(approval, F.lit("human_approval")),
        F.when(F.col("outcome") == "run", F.lit("call"))
         .when(F.col("outcome") == "blocked", F.lit("block"))))
    before = (Window.partitionBy("turn_id").orderBy("step_index")
                    .rowsBetween(Window.unboundedPreceding, -1))
    per_step = (reached.withColumn("_kinds", kinds)
                       .withColumn("_offset", F.coalesce(F.sum(F.size("_kinds")).over(before),
                                                         F.lit(0))))
    return (per_step.select("turn_id", "step_index", "action", "_offset", "outcome", "route",
                            "decision", F.posexplode("_kinds").alias("_pos", "kind"))
                    .select("turn_id", (F.col("_offset") + F.col("_pos")).cast("long").alias("seq"),
                            "step_index", "kind", "action"))

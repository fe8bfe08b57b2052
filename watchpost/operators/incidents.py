"""Candidates to incidents: union, dedup by evidence, risk scoring and numbering."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.functions.columns import not_nan, risk_band
from watchpost.operators import detect as D
from watchpost.operators.temporal import number_rows
from watchpost.schemas import CANDIDATE_COLUMNS, INCIDENT_COLUMNS
from watchpost.session import materialize

# Size bonus: points per linked id and its cap; confidence bonus: points per
# unit of mean confidence and its cap; overall score cap.
POINTS_PER_LINK, LINK_POINTS_CAP = 3, 15
POINTS_PER_CONFIDENCE, CONFIDENCE_POINTS_CAP = 10, 10
SCORE_CAP = 100


def relevant_rows(events: DataFrame, logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The anomalies and unusual logs, which are all that the rules look at.

    Canonical rows may still hold re-delivered copies, which agree in all columns
    kept here; they are removed after the filter, so only few rows are shuffled.
    """
    anomalies = events.filter("anomaly").select(*D.EVENT_COLUMNS).dropDuplicates(["event_id"])
    unusual = logs.filter(D.is_unusual()).select(*D.LOG_COLUMNS).dropDuplicates(["log_id"])
    return anomalies, unusual


def detection_inputs(events: DataFrame, logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`relevant_rows`, written once for all rules."""
    anomalies, unusual = relevant_rows(events, logs)
    return materialize(anomalies), materialize(unusual)


def rule_candidates(events: DataFrame, logs: DataFrame, zones: DataFrame,
                    cfg: D.DetectionConfig = D.DetectionConfig()) -> list[DataFrame]:
    """The four rules' candidates, in rule order."""
    return [D.detect_intrusion(events, zones, cfg), D.detect_repeated_denials(logs, cfg),
            D.detect_cross_anomaly(events, logs, cfg), D.detect_tailgate_door(logs, cfg)]


def union_candidates(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL of candidate frames (private columns kept when present)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _ensure_private(cands: DataFrame) -> DataFrame:
    out = cands
    if "_rule_rank" not in out.columns:
        expr = F.lit(len(D.RULES) + 1)
        for spec in reversed(D.RULES):
            expr = F.when(F.col("rule") == spec.rule, F.lit(spec.rank)).otherwise(expr)
        out = out.withColumn("_rule_rank", expr)
    defaults = {"_ord_ts": F.lit(None).cast("timestamp"), "_ord_id": F.lit(None).cast("string"),
                "_conf_sum": F.lit(None).cast("double"), "_conf_n": F.lit(None).cast("long")}
    for name, value in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, value)
    return out


def dedup_candidates(cands: DataFrame) -> DataFrame:
    """One candidate per (rule, sorted event ids, sorted log ids): the first in
    rule order, then within-rule order. Different rules never merge."""
    cands = _ensure_private(cands)
    payload = [c for c in cands.columns]
    order = F.struct("_rule_rank", "_ord_ts", "_ord_id")
    kept = (cands.groupBy("rule", F.array_sort("linked_event_ids").alias("_ek"),
                          F.array_sort("linked_log_ids").alias("_lk"))
                 .agg(F.min_by(F.struct(*payload), order).alias("_c")))
    return kept.select("_c.*")


def find_candidates(events: DataFrame, logs: DataFrame, zones: DataFrame,
                    cfg: D.DetectionConfig | None = None) -> DataFrame:
    """Distinct candidates of all rules; each feed is read once.

    Without ``cfg``, time buckets are fitted to the densest zone.
    """
    events, logs = detection_inputs(events, logs)
    cfg = cfg or D.DetectionConfig().fitted(logs)
    return dedup_candidates(union_candidates(rule_candidates(events, logs, zones, cfg)))


def score_candidates(cands: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Adds ``risk_score``, ``risk_band`` and ``human_review_required``.

    score = min(trunc(base + min(3 * links, 15) + min(10 * mean_conf, 10)), 100),
    where mean_conf is the mean valid confidence of the linked events found in
    ``events`` (0 points when there are none). Without ``events`` the
    confidences carried by the built-in detectors are used, skipping the join.
    """
    cands = _ensure_private(cands)
    if events is not None:
        key = ["rule", "_ek", "_lk"]
        keyed = cands.withColumn("_ek", F.array_sort("linked_event_ids")).withColumn(
            "_lk", F.array_sort("linked_log_ids"))
        conf = events.filter(not_nan("confidence_score")).select(
            F.col("event_id").alias("_eid"), F.col("confidence_score").alias("_c"))
        links = keyed.select(*key, F.explode("linked_event_ids").alias("_eid"))
        means = (links.join(conf, "_eid").groupBy(*key)
                      .agg(F.sum("_c").alias("_s"), F.count("_c").alias("_n")))
        cands = (keyed.join(means, key, "left")
                      .withColumn("_conf_sum", F.col("_s")).withColumn("_conf_n", F.col("_n"))
                      .drop("_s", "_n", "_ek", "_lk"))
    base = F.lit(D.UNKNOWN_RULE_BASE_RISK)
    for spec in D.RULES:
        base = F.when(F.col("rule") == spec.rule, F.lit(spec.base_risk)).otherwise(base)
    n_links = (F.coalesce(F.size("linked_event_ids"), F.lit(0))
               + F.coalesce(F.size("linked_log_ids"), F.lit(0)))
    mean = F.when(F.coalesce(F.col("_conf_n"), F.lit(0)) > 0,
                  F.col("_conf_sum") / F.col("_conf_n"))
    # least() skips nulls, so the mean is defaulted first: no linked event, no points.
    bonus = F.least(F.lit(POINTS_PER_CONFIDENCE) * F.coalesce(mean, F.lit(0.0)),
                    F.lit(float(CONFIDENCE_POINTS_CAP)))
    raw = base + F.least(F.lit(POINTS_PER_LINK) * n_links, F.lit(LINK_POINTS_CAP)) + bonus
    score = F.least(raw.cast("int"), F.lit(SCORE_CAP))
    return (cands.withColumn("risk_score", score)
                 .withColumn("risk_band", risk_band("risk_score"))
                 .withColumn("human_review_required", F.col("risk_band") == "critical"))


def assemble_incidents(scored: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Numbers scored candidates ``INC-%06d`` densely from 1 in candidate order
    and adds the empty summary columns and the run time."""
    numbered = number_rows(scored, ["_rule_rank", "_ord_ts", "_ord_id"], "_n")
    return numbered.select(
        F.format_string("INC-%06d", F.col("_n")).alias("incident_id"), "site_id", "zone_id",
        "incident_start", "incident_end", "incident_type", "linked_event_ids",
        "linked_log_ids", "risk_score", "risk_band", F.lit("").alias("summary_text"),
        F.lit("").alias("recommended_action"),
        F.array().cast("array<string>").alias("citation_doc_ids"), "human_review_required",
        F.lit(created_at).cast("timestamp").alias("created_at"), "rule")


def build_incidents(events: DataFrame, logs: DataFrame, zones: DataFrame,
                    created_at: dt.datetime,
                    cfg: D.DetectionConfig | None = None) -> DataFrame:
    """Canonical events and logs to numbered, scored incidents."""
    cands = find_candidates(events, logs, zones, cfg)
    return assemble_incidents(score_candidates(cands), created_at).select(*INCIDENT_COLUMNS)


def public_candidates(cands: DataFrame) -> DataFrame:
    return cands.select(*CANDIDATE_COLUMNS)

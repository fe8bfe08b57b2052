"""Analyst-facing views over the incidents table: lookups, queues, briefs, plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions.redact import redact
from watchpost.operators.detect import RULES


class UnknownIncidentError(KeyError):
    """Requested incident ids that do not exist."""


def incident_lookup(incidents: DataFrame, ids: list[str]) -> DataFrame:
    """Evidence and score view of the requested ids; unknown ids are an error.

    The requested ids become a small DataFrame joined to the incidents; an anti
    join finds the unknown ones, so only those (never incidents) reach the driver.
    """
    spark = incidents.sparkSession
    wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "incident_id string")
    missing = [r[0] for r in wanted.join(incidents.select("incident_id"), "incident_id",
                                         "left_anti").collect()]
    if missing:
        raise UnknownIncidentError("unknown incident ids: " + ", ".join(sorted(missing)))
    return incidents.join(F.broadcast(wanted), "incident_id", "left_semi").select(
        "incident_id", "incident_type", "zone_id", "incident_start", "incident_end",
        "linked_event_ids", "linked_log_ids", "risk_score", "risk_band")


def incident_worklist(incidents: DataFrame, ids: list[str] | None = None,
                      limit: int = 50) -> DataFrame:
    """First ``limit`` incidents by id, with 90- and 60-character previews."""
    src = incidents if ids is None else incidents.filter(F.col("incident_id").isin(list(ids)))
    top = src.orderBy("incident_id").limit(limit)
    w = Window.orderBy("incident_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"), "incident_id", "incident_type",
        "risk_band", "risk_score", "zone_id",
        F.substring("summary_text", 1, 90).alias("summary_preview"),
        F.substring("recommended_action", 1, 60).alias("action_preview"))


def incident_queue_by_risk(incidents: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` incidents by score, then start time, then id (a top-k sort)."""
    order = [F.desc("risk_score"), F.asc("incident_start"), F.asc("incident_id")]
    top = incidents.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "incident_id", "risk_score", "risk_band", "incident_type", "zone_id",
                      "incident_start")


def representative_incidents(incidents: DataFrame) -> DataFrame:
    """Lowest-id incident per (band, type), by a grouped min rather than a window."""
    best = incidents.groupBy("risk_band", "incident_type").agg(
        F.min(F.struct("incident_id", "zone_id", "risk_score", "incident_start")).alias("_b"))
    return best.select("risk_band", "incident_type", "_b.incident_id", "_b.zone_id",
                       "_b.risk_score", "_b.incident_start")


def _ids_or_none(c: str) -> F.Column:
    return F.coalesce(F.nullif(F.array_join(c, ","), F.lit("")), F.lit("none"))


def incident_briefs(incidents: DataFrame, supplied: DataFrame | None = None) -> DataFrame:
    """One redacted text line per incident; caller-supplied text wins."""
    line = F.format_string(
        "Incident %s (%s), risk_band=%s, risk_score=%s, zone=%s. Linked events: %s; "
        "linked logs: %s.", "incident_id", "incident_type", "risk_band",
        F.col("risk_score").cast("string"), "zone_id", _ids_or_none("linked_event_ids"),
        _ids_or_none("linked_log_ids"))
    out = incidents.select("incident_id", line.alias("brief"))
    if supplied is not None:
        out = (out.join(supplied.select("incident_id", F.col("text").alias("_t")),
                        "incident_id", "left")
                  .select("incident_id", F.coalesce("_t", "brief").alias("brief")))
    return out.select("incident_id", redact("brief").alias("brief"))


def category_of_type() -> F.Column:
    expr = F.lit(None).cast("string")
    for spec in reversed(RULES):
        expr = F.when(F.col("incident_type") == spec.incident_type, spec.category).otherwise(expr)
    return expr


def incident_queries(incidents: DataFrame) -> DataFrame:
    """Retrieval query text and category hint per incident."""
    text = F.concat(F.col("incident_type"), F.lit(" in zone "), F.col("zone_id"),
                    F.lit("; events "), F.array_join("linked_event_ids", ","),
                    F.lit("; logs "), F.array_join("linked_log_ids", ","))
    return incidents.select("incident_id", text.alias("query_text"),
                            category_of_type().alias("category"))


# The scripted triage plan: read steps every incident gets, then escalation.
READ_STEPS = ("incident.fuse", "incident.score", "sop.retrieve", "incident.summarize")
ESCALATE_STEP = "incident.escalate"


def triage_actions(incidents: DataFrame) -> DataFrame:
    """Four read steps per incident, plus escalation with the score when critical."""
    steps = [F.struct(F.lit(i).alias("step_index"), F.lit(a).alias("action"),
                      F.lit(None).cast("int").alias("risk_band_score"))
             for i, a in enumerate(READ_STEPS)]
    esc = F.struct(F.lit(len(READ_STEPS)).alias("step_index"), F.lit(ESCALATE_STEP).alias("action"),
                   F.col("risk_score").cast("int").alias("risk_band_score"))
    plan = F.when(F.col("risk_band") == "critical", F.array(*steps, esc)).otherwise(
        F.array(*steps))
    return (incidents.select("incident_id", F.explode(plan).alias("s"))
                     .select("incident_id", "s.step_index", "s.action", "s.risk_band_score"))


def incident_counts(incidents: DataFrame) -> DataFrame:
    """Counts by band, by rule, and of incidents needing review (one pass)."""
    stacked = incidents.select(F.explode(F.array(
        F.struct(F.lit("band").alias("dimension"), F.col("risk_band").alias("value"),
                 F.lit(1).alias("w")),
        F.struct(F.lit("rule").alias("dimension"), F.col("rule").alias("value"),
                 F.lit(1).alias("w")),
        F.struct(F.lit("review").alias("dimension"), F.lit("true").alias("value"),
                 F.when(F.col("human_review_required"), 1).otherwise(0).alias("w")))).alias("s"))
    zero = incidents.sparkSession.createDataFrame(
        [("review", "true", 0)], "dimension string, value string, w int")
    rows = stacked.select("s.*").unionByName(zero)
    return (rows.groupBy("dimension", "value").agg(F.sum("w").cast("long").alias("n"))
                .filter((F.col("dimension") == "review") | (F.col("n") > 0)))

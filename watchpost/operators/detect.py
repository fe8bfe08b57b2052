"""Detection rules over canonical events and logs; each returns candidates.

Candidates carry the public candidate columns plus private ordering and
confidence columns (prefixed ``_``) that incident assembly uses:
``_rule_rank``, ``_ord_ts`` and ``_ord_id`` give the within-rule order, and
``_conf_sum`` / ``_conf_n`` carry the linked events' valid confidences so
scoring needs no second join to the events.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchpost.functions.columns import MINUTE_US, at_least, not_nan
from watchpost.operators.temporal import (DEFAULT_BUCKET_US, broadcast_if_small, bucket_of,
                                          first_match_forward, fit_bucket_us,
                                          forward_lead)
from watchpost.schemas import CANDIDATE_COLUMNS


@dataclass(frozen=True)
class RuleSpec:
    rule: str
    incident_type: str
    label: str
    base_risk: int
    category: str
    rank: int


# The four detection rules: rule name, incident type, display label, base risk,
# policy-document category, and rank in candidate order.
RULES = (
    RuleSpec("intrusion_restricted", "suspected_unauthorized_entry",
             "Restricted-Zone Intrusion", 70, "intrusion", 1),
    RuleSpec("repeated_denials", "repeated_badge_denials",
             "Repeated Badge Denials", 55, "denials", 2),
    RuleSpec("cross_anomaly", "cross_anomaly_correlation",
             "Surveillance + Access Anomaly Correlation", 60, "correlation", 3),
    RuleSpec("tailgate_door", "tailgate_door_activity",
             "Tailgating + Door Activity", 65, "tailgate", 4),
)
RULE_BY_NAME = {r.rule: r for r in RULES}
UNKNOWN_RULE_BASE_RISK = 40
UNUSUAL_RESULTS = ("denied", "invalid", "tailgate")
# Columns that the rules read.
EVENT_COLUMNS = ["event_id", "site_id", "zone_id", "event_timestamp", "confidence_score", "anomaly"]
LOG_COLUMNS = ["log_id", "site_id", "zone_id", "log_timestamp", "access_result", "reason"]


@dataclass(frozen=True)
class DetectionConfig:
    intrusion_min_confidence: float = 0.85
    denial_window_minutes: int = 60
    denial_min_count: int = 3
    cross_window_minutes: int = 10
    tailgate_window_minutes: int = 10
    bucket_us: int = DEFAULT_BUCKET_US

    def fitted(self, logs: DataFrame, rows_per_bucket: int = 5_000_000) -> "DetectionConfig":
        """This configuration with a time-bucket width fitted to the densest
        zone-hour of ``logs``: on inputs where one zone holds a large share of
        all rows, narrower buckets split its windows into task-sized pieces."""
        reach = max(self.denial_window_minutes, self.tailgate_window_minutes,
                    2 * self.cross_window_minutes) * MINUTE_US
        width = fit_bucket_us(logs, "zone_id", "log_timestamp", reach, rows_per_bucket)
        return replace(self, bucket_us=width)


def is_unusual() -> F.Column:
    """Whether any rule looks at an access log."""
    return F.col("access_result").isin(*UNUSUAL_RESULTS) | (F.col("reason") == "forced_door")


def empty_ids() -> F.Column:
    return F.array().cast(T.ArrayType(T.StringType()))


PRIVATE_COLUMNS = ["_rule_rank", "_ord_ts", "_ord_id", "_conf_sum", "_conf_n"]


def _candidate(spec: RuleSpec, linked_events, linked_logs, start, end, site, zone,
               ord_ts, ord_id, conf_sum, conf_n) -> list:
    return [F.lit(spec.incident_type).alias("incident_type"), F.lit(spec.rule).alias("rule"),
            linked_events.alias("linked_event_ids"), linked_logs.alias("linked_log_ids"),
            start.alias("incident_start"), end.alias("incident_end"),
            site.alias("site_id"), zone.alias("zone_id"),
            F.lit(spec.rank).alias("_rule_rank"), ord_ts.cast("timestamp").alias("_ord_ts"),
            ord_id.cast("string").alias("_ord_id"), conf_sum.cast("double").alias("_conf_sum"),
            conf_n.cast("long").alias("_conf_n")]


def _event_conf():
    valid = not_nan("confidence_score")
    return (F.when(valid, F.col("confidence_score")), F.when(valid, 1).otherwise(0))


def public(cands: DataFrame) -> DataFrame:
    """Drop the private columns, leaving the candidate schema."""
    return cands.select(*CANDIDATE_COLUMNS)


def detect_intrusion(events: DataFrame, zones: DataFrame,
                     cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Anomalies at or above the confidence threshold in restricted zones.

    A semi join against the restricted zone ids, which are broadcast only when
    a bounded count shows the dimension is small.
    """
    spec = RULE_BY_NAME["intrusion_restricted"]
    restricted = zones.filter(F.col("restricted")).select("zone_id").distinct()
    hits = (events.filter(F.col("anomaly") & at_least("confidence_score",
                                                      cfg.intrusion_min_confidence))
                  .join(broadcast_if_small(restricted), "zone_id", "left_semi"))
    conf_sum, conf_n = _event_conf()
    return hits.select(*_candidate(
        spec, F.array("event_id"), empty_ids(), F.col("event_timestamp"), F.col("event_timestamp"),
        F.col("site_id"), F.col("zone_id"), F.lit(None), F.col("event_id"), conf_sum, conf_n))


def _denial_bursts(logs: DataFrame, group_cols: list[str], cfg: DetectionConfig) -> DataFrame:
    window_us = cfg.denial_window_minutes * MINUTE_US
    denials = (logs.filter((F.col("access_result") == "denied") & F.col("zone_id").isNotNull())
                   .select(*[c for c in group_cols if c != "zone_id"], "zone_id", "site_id",
                           "log_id", "log_timestamp"))
    order = ["log_timestamp", "log_id"]
    led = forward_lead(denials, group_cols, "log_timestamp", order, cfg.denial_min_count - 1,
                       window_us, cfg.bucket_us)
    starts = (led.filter(F.col("_lead_us") <= F.col("_t_us") + F.lit(window_us))
                 .groupBy(*group_cols)
                 .agg(F.min(F.struct(F.col("log_timestamp").alias("t"),
                                     F.col("log_id").alias("id"))).alias("_s")))
    first_site = denials.groupBy(*group_cols).agg(
        F.min_by("site_id", F.struct("log_timestamp", "log_id")).alias("site_id"))
    s_us = F.unix_micros(F.col("_s.t"))
    start_buckets = starts.withColumn(
        "_b", F.explode(F.array_distinct(F.array(
            bucket_of(s_us, cfg.bucket_us),
            bucket_of(s_us + F.lit(window_us), cfg.bucket_us)))))
    keyed = denials.withColumn("_b", bucket_of(F.unix_micros("log_timestamp"), cfg.bucket_us))
    t, i = F.col("log_timestamp"), F.col("log_id")
    in_burst = (((t > F.col("_s.t")) | ((t == F.col("_s.t")) & (i >= F.col("_s.id"))))
                & (F.unix_micros(t) <= s_us + F.lit(window_us)))
    linked = (keyed.drop("site_id").join(start_buckets, [*group_cols, "_b"])
                   .filter(in_burst)
                   .groupBy(*group_cols)
                   .agg(F.first("_s").alias("_s"),
                        F.sort_array(F.collect_list(F.struct(t.alias("t"), i.alias("id"))))
                        .alias("_linked")))
    return linked.join(first_site, group_cols)


def detect_repeated_denials(logs: DataFrame,
                            cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per zone, the earliest burst of ``denial_min_count`` denials within the window.

    The burst start is the first denial (by time, then id) whose forward window
    holds enough denials, found with ``lead`` over (zone, time bucket)
    partitions; the burst's members are then joined back by bucket.
    """
    spec = RULE_BY_NAME["repeated_denials"]
    bursts = _denial_bursts(logs, ["zone_id"], cfg)
    return bursts.select(*_candidate(
        spec, empty_ids(), F.transform("_linked", lambda x: x["id"]), F.col("_s.t"),
        F.element_at("_linked", -1)["t"], F.col("site_id"), F.col("zone_id"),
        F.lit(None), F.col("zone_id"), F.lit(None), F.lit(0)))


def repeated_denials_by_day(logs: DataFrame,
                            cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """As :func:`detect_repeated_denials`, separately for each zone and UTC day."""
    spec = RULE_BY_NAME["repeated_denials"]
    with_day = logs.withColumn("day", F.to_date("log_timestamp"))
    bursts = _denial_bursts(with_day, ["zone_id", "day"], cfg)
    return bursts.select(
        "zone_id", "day", F.lit(spec.incident_type).alias("incident_type"),
        F.lit(spec.rule).alias("rule"), empty_ids().alias("linked_event_ids"),
        F.transform("_linked", lambda x: x["id"]).alias("linked_log_ids"),
        F.col("_s.t").alias("incident_start"),
        F.element_at("_linked", -1)["t"].alias("incident_end"), "site_id")


def detect_cross_anomaly(events: DataFrame, logs: DataFrame,
                         cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Each anomaly (any confidence) with the first unusual log in its zone
    within the window either side, by (time, id)."""
    spec = RULE_BY_NAME["cross_anomaly"]
    w_us = cfg.cross_window_minutes * MINUTE_US
    anomalies = events.filter(F.col("anomaly")).select(
        "event_id", "site_id", "zone_id", "event_timestamp", "confidence_score")
    unusual = logs.filter(F.col("access_result").isin(*UNUSUAL_RESULTS)).select(
        "zone_id", "log_id", "log_timestamp")
    matched = first_match_forward(
        anomalies, unusual, "zone_id", F.unix_micros("event_timestamp") - F.lit(w_us), 2 * w_us,
        "log_timestamp", "log_id", ["log_id", "log_timestamp"], cfg.bucket_us)
    conf_sum, conf_n = _event_conf()
    m = F.col("match")
    return matched.select(*_candidate(
        spec, F.array("event_id"), F.array(m["log_id"]),
        F.least("event_timestamp", m["log_timestamp"]),
        F.greatest("event_timestamp", m["log_timestamp"]), F.col("site_id"), F.col("zone_id"),
        F.lit(None), F.col("event_id"), conf_sum, conf_n))


def detect_tailgate_door(logs: DataFrame, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Each tailgate with the first forced-door log in its zone within the next
    window, by (time, id); a tailgate may match itself."""
    spec = RULE_BY_NAME["tailgate_door"]
    w_us = cfg.tailgate_window_minutes * MINUTE_US
    tailgates = logs.filter(F.col("access_result") == "tailgate").select(
        "log_id", "site_id", "zone_id", "log_timestamp")
    doors = logs.filter(F.col("reason") == "forced_door").select(
        "zone_id", "log_id", "log_timestamp")
    matched = first_match_forward(
        tailgates, doors, "zone_id", F.unix_micros("log_timestamp"), w_us,
        "log_timestamp", "log_id", ["log_id", "log_timestamp"], cfg.bucket_us)
    m = F.col("match")
    return matched.select(*_candidate(
        spec, empty_ids(), F.array_distinct(F.array("log_id", m["log_id"])),
        F.col("log_timestamp"), m["log_timestamp"], F.col("site_id"), F.col("zone_id"),
        F.col("log_timestamp"), F.col("log_id"), F.lit(None), F.lit(0)))

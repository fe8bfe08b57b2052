"""Feed profiles, activity rollups and threshold calibration statistics.

Every statistic is a single aggregation pass (partial aggregates per task,
one small final merge); no fact rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.functions.columns import at_least, not_nan, zone_letter_restricted
from watchpost.functions.stats import chi2_upper_tail, student_t_two_sided
from watchpost.operators.detect import UNUSUAL_RESULTS
from watchpost.operators.temporal import broadcast_if_small

ACCESS_RESULTS = ("granted", "denied", "invalid", "tailgate")


def feed_profile(events: DataFrame, logs: DataFrame, sentinel_drops: DataFrame) -> DataFrame:
    """One-row health profile of the canonical feeds."""
    ev = events.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("anomaly").alias("n_anomalies"),
        F.count_if(F.col("anomaly") & at_least("confidence_score", 0.85))
        .alias("n_high_conf_anomalies"))
    lg = logs.agg(F.count(F.lit(1)).alias("n_logs"),
                  *[F.count_if(F.col("access_result") == r).alias(f"n_{r}")
                    for r in ACCESS_RESULTS])
    sites = (events.select("site_id").unionByName(logs.select("site_id"))
                   .agg(F.count_distinct("site_id").alias("n_sites")))
    row = ev.crossJoin(lg).crossJoin(sentinel_drops).crossJoin(sites)
    return row.select(
        "n_events", "n_anomalies",
        F.try_divide("n_anomalies", "n_events").alias("anomaly_rate"),
        "n_high_conf_anomalies", "n_logs", "n_granted", "n_denied", "n_invalid", "n_tailgate",
        "n_sentinel_dropped", "n_sites")


def daily_zone_activity(logs: DataFrame) -> DataFrame:
    """Badge counts by outcome per (day, site, zone), (day, site) and day in one
    grouping-sets pass."""
    counts = [F.count(F.lit(1)).alias("n_total")] + [
        F.count_if(F.col("access_result") == r).alias(f"n_{r}") for r in ACCESS_RESULTS]
    with_day = logs.select(F.to_date("log_timestamp").alias("day"), "site_id", "zone_id",
                           "access_result")
    rolled = with_day.rollup("day", "site_id", "zone_id").agg(
        F.grouping_id().alias("_g"), *counts)
    level = (F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "site")
              .when(F.col("_g") == 3, "day"))
    return (rolled.withColumn("level", level).filter(F.col("level").isNotNull())
                  .select("day", "site_id", "zone_id", "level", "n_total", "n_granted",
                          "n_denied", "n_invalid", "n_tailgate"))


def approx_daily_distinct_users(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per (zone, UTC day) from mergeable HLL sketches.

    Each task builds a sketch per group (at most 2^lg_config_k registers) and
    only sketches are shuffled. Small groups are counted exactly (the sketch
    keeps a list of hashes until it fills); large ones within about 0.8%.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return (logs.filter(F.col("user_id").isNotNull() & F.col("zone_id").isNotNull())
                .groupBy("zone_id", F.to_date("log_timestamp").alias("day"))
                .agg(F.hll_sketch_estimate(sketch).alias("n_users")))


def approx_confidence_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of confidence per event type."""
    valid = events.filter(not_nan("confidence_score") & F.col("event_type").isNotNull())
    q = F.percentile_approx("confidence_score", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                 .select("event_type", "n", F.col("_q")[0].alias("q50"),
                         F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


def zone_outcome_crosstab(logs: DataFrame) -> DataFrame:
    """2x2 counts of restricted zone (zone letter D) against unusual outcome;
    all four cells present."""
    flags = logs.filter(F.col("zone_id").isNotNull()).select(
        zone_letter_restricted("zone_id").alias("restricted"),
        F.col("access_result").isin(*UNUSUAL_RESULTS).alias("unusual"))
    cells = flags.groupBy("restricted", "unusual").agg(F.count(F.lit(1)).alias("n"))
    spark = logs.sparkSession
    grid = spark.createDataFrame([(r, u) for r in (False, True) for u in (False, True)],
                                 "restricted boolean, unusual boolean")
    return (grid.join(F.broadcast(cells), ["restricted", "unusual"], "left")
                .select("restricted", "unusual", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def chi_square_cramers_v(crosstab: DataFrame) -> DataFrame:
    """Yates-corrected chi-square, its p-value (1 dof) and Cramér's V on a 2x2 table;
    skipped when a cell is empty."""
    c = crosstab.agg(
        *[F.sum(F.when((F.col("restricted") == r) & (F.col("unusual") == u), F.col("n"))
                .otherwise(0)).cast("double").alias(f"o{int(r)}{int(u)}")
          for r in (False, True) for u in (False, True)])
    o = {k: F.col(f"o{k}") for k in ("00", "01", "10", "11")}
    n = o["00"] + o["01"] + o["10"] + o["11"]
    row = {"0": o["00"] + o["01"], "1": o["10"] + o["11"]}
    colt = {"0": o["00"] + o["10"], "1": o["01"] + o["11"]}
    chi2 = None
    for k, obs in o.items():
        e = row[k[0]] * colt[k[1]] / n
        term = F.pow(F.greatest(F.abs(obs - e) - 0.5, F.lit(0.0)), 2) / e
        chi2 = term if chi2 is None else chi2 + term
    ok = (o["00"] > 0) & (o["01"] > 0) & (o["10"] > 0) & (o["11"] > 0)
    stat = F.when(ok, chi2)
    return c.select(
        n.cast("long").alias("n"), stat.alias("chi2"), F.lit(1).alias("dof"),
        F.when(ok, chi2_upper_tail(chi2, F.lit(1.0))).alias("p_value"),
        F.when(ok, F.sqrt(chi2 / n)).alias("cramers_v"),
        F.when(ok, "ok").otherwise("skipped").alias("status"))


def welch_t_cohens_d(events: DataFrame, min_group: int = 5) -> DataFrame:
    """Welch t-test (two-sided) and unweighted-pooled Cohen's d of confidence,
    anomalies against normal events."""
    valid = events.filter(not_nan("confidence_score"))
    g = valid.agg(
        F.count_if("anomaly").alias("n1"), F.count_if(~F.col("anomaly")).alias("n0"),
        F.avg(F.when(F.col("anomaly"), F.col("confidence_score"))).alias("m1"),
        F.avg(F.when(~F.col("anomaly"), F.col("confidence_score"))).alias("m0"),
        F.var_samp(F.when(F.col("anomaly"), F.col("confidence_score"))).alias("v1"),
        F.var_samp(F.when(~F.col("anomaly"), F.col("confidence_score"))).alias("v0"))
    n1, n0, m1, m0, v1, v0 = (F.col(c) for c in ("n1", "n0", "m1", "m0", "v1", "v0"))
    se2 = v1 / n1 + v0 / n0
    t = (m1 - m0) / F.sqrt(se2)
    dof = se2 * se2 / (F.pow(v1 / n1, 2) / (n1 - 1) + F.pow(v0 / n0, 2) / (n0 - 1))
    ok = (n1 >= min_group) & (n0 >= min_group)
    return g.select(
        n1.cast("long").alias("n_anomaly"), n0.cast("long").alias("n_normal"),
        m1.alias("mean_anomaly"), m0.alias("mean_normal"),
        F.when(ok, t).alias("t_stat"), F.when(ok, dof).alias("dof"),
        F.when(ok, student_t_two_sided(t, dof)).alias("p_value"),
        F.when(ok, (m1 - m0) / F.sqrt((v1 + v0) / 2)).alias("cohens_d"),
        F.when(ok, "ok").otherwise("skipped").alias("status"))


def recall_at_threshold(events: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Share of anomalies whose confidence reaches ``threshold``."""
    a = events.filter(F.col("anomaly"))
    agg = a.agg(F.count(F.lit(1)).alias("n_anomalies"),
                F.count_if(at_least("confidence_score", threshold)).alias("n_recalled"))
    return agg.select(F.lit(float(threshold)).alias("threshold"), "n_anomalies", "n_recalled",
                      F.when(F.col("n_anomalies") > 0,
                             F.col("n_recalled") / F.col("n_anomalies")).alias("recall"))


def threshold_grid(start: float = 0.50, stop: float = 0.95, step: float = 0.05) -> list[float]:
    n = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 10) for i in range(n)]


def confidence_threshold_sweep(events: DataFrame, zones: DataFrame,
                               thresholds: list[float] | None = None) -> DataFrame:
    """Recall and intrusion-candidate count per threshold, in one pass over events.

    Each threshold is a conditional count, so the grid adds columns, not scans.
    """
    thresholds = thresholds or threshold_grid()
    restricted = zones.filter(F.col("restricted")).select(
        F.col("zone_id"), F.lit(True).alias("_restricted")).distinct()
    a = (events.filter(F.col("anomaly"))
               .join(broadcast_if_small(restricted), "zone_id", "left")
               .withColumn("_restricted", F.coalesce("_restricted", F.lit(False))))
    aggs = [F.count(F.lit(1)).alias("n_anomalies")]
    for i, t in enumerate(thresholds):
        hit = at_least("confidence_score", t)
        aggs += [F.count_if(hit).alias(f"r{i}"), F.count_if(hit & F.col("_restricted")).alias(f"x{i}")]
    wide = a.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"r{i}").alias("n_recalled"),
                 F.col(f"x{i}").alias("n_intrusions")) for i, t in enumerate(thresholds)]))
    return (wide.select("n_anomalies", stacked.alias("s"))
                .select("s.threshold", "s.n_recalled",
                        F.when(F.col("n_anomalies") > 0,
                               F.col("s.n_recalled") / F.col("n_anomalies")).alias("recall"),
                        "s.n_intrusions"))


# Earlier published calibration figures the checks are compared against.
BASELINE_CRAMERS_V = 0.0221
BASELINE_CHI2_P = 0.0341
BASELINE_T_STAT = 7.852
BASELINE_COHENS_D = 0.21
# Verdict limits: fail when V reaches this; warn above this p-value or below this recall.
FAIL_CRAMERS_V = 0.30
WARN_CHI2_P = 0.10
WARN_RECALL = 0.70


def calibration_report(chi: DataFrame, welch: DataFrame, recall: DataFrame,
                       n_critical: DataFrame) -> DataFrame:
    """One row per check: value, earlier baseline and verdict (pass, warn, fail, skipped)."""
    row = (chi.select("cramers_v", F.col("p_value").alias("chi2_p"))
              .crossJoin(welch.select("mean_anomaly", "mean_normal", "t_stat", "cohens_d",
                                      F.col("status").alias("welch_status")))
              .crossJoin(recall.select("recall"))
              .crossJoin(n_critical.select(F.col("n").cast("double").alias("n_critical"))))
    welch_ok = F.col("welch_status") == "ok"

    def check(name, value, baseline, bad):
        return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"),
                        F.lit(baseline).cast("double").alias("baseline"),
                        F.when(value.isNull(), "skipped").otherwise(bad).alias("verdict"))

    v, p = F.col("cramers_v"), F.col("chi2_p")
    diff = F.when(welch_ok, F.col("mean_anomaly") - F.col("mean_normal"))
    checks = [
        check("cramers_v", v, BASELINE_CRAMERS_V,
              F.when(v >= FAIL_CRAMERS_V, "fail").otherwise("pass")),
        check("chi2_p_value", p, BASELINE_CHI2_P,
              F.when(p > WARN_CHI2_P, "warn").otherwise("pass")),
        check("mean_order", diff, None, F.when(diff <= 0, "fail").otherwise("pass")),
        check("t_stat", F.col("t_stat"), BASELINE_T_STAT, F.lit("pass")),
        check("cohens_d", F.col("cohens_d"), BASELINE_COHENS_D, F.lit("pass")),
        check("recall", F.col("recall"), None,
              F.when(F.col("recall") < WARN_RECALL, "warn").otherwise("pass")),
        check("critical_incidents", F.col("n_critical"), None,
              F.when(F.col("n_critical") == 0, "warn").otherwise("pass")),
    ]
    return row.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


class CalibrationFailed(RuntimeError):
    """Raised by the calibration job when any check fails."""


def enforce_calibration(report: DataFrame) -> DataFrame:
    """Fail the run when a verdict is ``fail``; return the report otherwise."""
    failed = [r["check"] for r in report.filter(F.col("verdict") == "fail")
              .select("check").collect()]
    if failed:
        raise CalibrationFailed("calibration checks failed: " + ", ".join(failed))
    return report

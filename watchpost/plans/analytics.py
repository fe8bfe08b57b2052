"""Profiles, rollups, calibration statistics and analyst views of incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchpost.operators import access as AC
from watchpost.operators import cases as C
from watchpost.operators import stats as S
from watchpost.operators import views as V
from watchpost.operators.normalize import canonical_logs, sentinel_drop_count
from watchpost.plans.incidents import events_of, incidents_from, logs_of, zones_of
from watchpost.sources.tables import read_table, write_table

DEFAULT_LOOKUP_IDS = [f"INC-{i:06d}" for i in range(1, 11)]


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    drops = sentinel_drop_count(read_table(spark, data_dir, "badge_swipes"))
    return S.feed_profile(events_of(spark, data_dir), logs_of(spark, data_dir), drops)


def device_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with their zone's name and restriction flag (left join, zone kept as is)."""
    devices = read_table(spark, data_dir, "devices")
    zones = zones_of(spark, data_dir).select("zone_id", "zone_name", "restricted")
    return devices.join(zones, "zone_id", "left").select(
        "device_id", "device_type", "site_id", "zone_id", "zone_name", "restricted")


def zone_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_zone_activity(logs_of(spark, data_dir))


def daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_daily_distinct_users(logs_of(spark, data_dir))


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_confidence_quantiles(events_of(spark, data_dir))


def restricted_unusual_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.zone_outcome_crosstab(logs_of(spark, data_dir))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.chi_square_cramers_v(restricted_unusual_crosstab(spark, data_dir))


def confidence_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.welch_t_cohens_d(events_of(spark, data_dir))


def anomaly_recall(spark: SparkSession, data_dir: str, threshold: float = 0.85) -> DataFrame:
    return S.recall_at_threshold(events_of(spark, data_dir), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.confidence_threshold_sweep(events_of(spark, data_dir), zones_of(spark, data_dir))


def cases_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that follow each other closely in a zone, as cases."""
    return C.incident_cases(incidents_from(spark, data_dir))


def site_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per site, rule and hour, by risk band."""
    return C.incidents_per_site_hour(incidents_from(spark, data_dir))


def _checked_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.check_grants(canonical_logs(read_table(spark, data_dir, "holder_swipes")),
                           read_table(spark, data_dir, "badge_holders"))


def zone_access_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, badge grants that the holder's authorization does not cover."""
    return AC.grant_faults_per_day(_checked_grants(spark, data_dir))


def run_zone_access_check(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every violating log with its holder and faults to ``out_dir``; return the daily counts."""
    checked = _checked_grants(spark, data_dir)
    write_table(checked.filter("wrong_zone OR before_valid").drop("known_holder"), out_dir)
    return AC.grant_faults_per_day(checked)


def critical_incident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_from(spark, data_dir).agg(
        F.count_if(F.col("risk_band") == "critical").alias("n"))


def calibration_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration statistics beside their baselines, with verdicts."""
    return S.calibration_report(chi_square_test(spark, data_dir),
                                confidence_t_test(spark, data_dir),
                                anomaly_recall(spark, data_dir),
                                critical_incident_count(spark, data_dir))


def run_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration job: computes the report and fails the run on any failed check."""
    return S.enforce_calibration(calibration_checks(spark, data_dir))


def incident_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.incident_counts(incidents_from(spark, data_dir))


def incident_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.representative_incidents(incidents_from(spark, data_dir))


def incident_evidence(spark: SparkSession, data_dir: str,
                      ids: list[str] | None = None) -> DataFrame:
    return V.incident_lookup(incidents_from(spark, data_dir), DEFAULT_LOOKUP_IDS if ids is None else ids)


def analyst_worklist(spark: SparkSession, data_dir: str, ids: list[str] | None = None,
                     limit: int = 50) -> DataFrame:
    return V.incident_worklist(incidents_from(spark, data_dir), ids, limit)


def risk_queue(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return V.incident_queue_by_risk(incidents_from(spark, data_dir), n)


def planner_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.incident_briefs(incidents_from(spark, data_dir))


def retrieval_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.incident_queries(incidents_from(spark, data_dir))


def scripted_triage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.triage_actions(incidents_from(spark, data_dir))

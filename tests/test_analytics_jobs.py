import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_rows
from watchpost.operators import stats as S
from watchpost.plans import analytics as A
from watchpost.plans import analytics_sql as Q
from watchpost.plans import incidents as P

CASES = [
    (A.feed_health, Q.FEED_HEALTH_SQL),
    (A.device_layout, Q.DEVICE_LAYOUT_SQL),
    (A.zone_daily_activity, Q.ZONE_DAILY_ACTIVITY_SQL),
    (A.restricted_unusual_crosstab, Q.RESTRICTED_UNUSUAL_CROSSTAB_SQL),
    (A.anomaly_recall, Q.ANOMALY_RECALL_SQL),
    (A.threshold_sweep, Q.THRESHOLD_SWEEP_SQL),
    (A.incident_summary_counts, Q.INCIDENT_SUMMARY_COUNTS_SQL),
    (A.incident_examples, Q.INCIDENT_EXAMPLES_SQL),
    (A.incident_evidence, Q.INCIDENT_EVIDENCE_SQL),
    (A.analyst_worklist, Q.ANALYST_WORKLIST_SQL),
    (A.risk_queue, Q.RISK_QUEUE_SQL),
    (A.planner_briefs, Q.PLANNER_BRIEFS_SQL),
    (A.retrieval_queries, Q.RETRIEVAL_QUERIES_SQL),
    (A.cases_per_zone, Q.ZONE_CASES_SQL),
    (A.site_hour_rollup, Q.SITE_HOUR_ROLLUP_SQL),
    (A.zone_access_faults, Q.ZONE_ACCESS_FAULTS_SQL),
    (A.scripted_triage_plan, Q.SCRIPTED_TRIAGE_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_p_values_at_textbook_critical_values(spark):
    df = spark.createDataFrame([(3.841458820694124, 2.2281388519649385)], "x double, t double")
    from watchpost.functions.stats import chi2_upper_tail, student_t_two_sided
    row = df.select(chi2_upper_tail(F.col("x"), F.lit(1.0)).alias("p"),
                    student_t_two_sided(F.col("t"), F.lit(10.0)).alias("q")).first()
    assert abs(row["p"] - 0.05) < 1e-9 and abs(row["q"] - 0.05) < 1e-9


def test_chi_square_matches_hand_computation(spark):
    tab = spark.createDataFrame([(False, False, 10), (False, True, 20), (True, False, 30),
                                 (True, True, 40)], "restricted boolean, unusual boolean, n long")
    r = S.chi_square_cramers_v(tab).first()
    # Yates: expected 12, 18, 28, 42; |o - e| - 0.5 = 1.5 in every cell.
    chi2 = sum(1.5 ** 2 / e for e in (12, 18, 28, 42))
    assert abs(r["chi2"] - chi2) < 1e-12 and abs(r["cramers_v"] - (chi2 / 100) ** 0.5) < 1e-12
    assert r["status"] == "ok" and r["dof"] == 1
    empty = tab.withColumn("n", F.when(F.col("restricted") & F.col("unusual"), 0)
                           .otherwise(F.col("n")))
    s = S.chi_square_cramers_v(empty).first()
    assert s["status"] == "skipped" and s["chi2"] is None and s["p_value"] is None


def test_welch_matches_numpy(spark, sf001):
    import numpy as np
    ev = P.events_of(spark, sf001).filter(~F.isnan("confidence_score")
                                          & F.col("confidence_score").isNotNull())
    pdf = ev.select("anomaly", "confidence_score").toPandas()
    a = pdf[pdf.anomaly].confidence_score.to_numpy()
    b = pdf[~pdf.anomaly].confidence_score.to_numpy()
    va, vb = a.var(ddof=1), b.var(ddof=1)
    t = (a.mean() - b.mean()) / np.sqrt(va / len(a) + vb / len(b))
    d = (a.mean() - b.mean()) / np.sqrt((va + vb) / 2)
    r = A.confidence_t_test(spark, sf001).first()
    assert r["status"] == "ok" and abs(r["t_stat"] - t) < 1e-9 and abs(r["cohens_d"] - d) < 1e-9
    assert 0 <= r["p_value"] < 1e-6


def test_welch_skips_small_groups(spark):
    ev = spark.createDataFrame([(True, 0.9), (False, 0.5)] * 3,
                               "anomaly boolean, confidence_score double")
    assert S.welch_t_cohens_d(ev, min_group=5).first()["status"] == "skipped"


def test_calibration_report_verdicts(spark, sf001):
    rows = {r["check"]: r for r in A.calibration_checks(spark, sf001).collect()}
    assert set(rows) == {"cramers_v", "chi2_p_value", "mean_order", "t_stat", "cohens_d",
                         "recall", "critical_incidents"}
    assert all(r["verdict"] in ("pass", "warn", "fail", "skipped") for r in rows.values())
    assert rows["t_stat"]["baseline"] == 7.852


def test_approx_distinct_users_within_tolerance(spark, sf001):
    approx = A.daily_distinct_users(spark, sf001)
    exact = (P.logs_of(spark, sf001).filter("user_id is not null and zone_id is not null")
             .groupBy("zone_id", F.to_date("log_timestamp").alias("day"))
             .agg(F.count_distinct("user_id").alias("x")))
    j = approx.join(exact, ["zone_id", "day"], "full").collect()
    assert all(r["n_users"] is not None and r["x"] is not None for r in j)
    err = [abs(r["n_users"] - r["x"]) / r["x"] for r in j]
    assert max(err) <= 0.10 and sum(e <= 0.05 for e in err) >= 0.95 * len(err)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    ev = P.events_of(spark, sf001).filter(~F.isnan("confidence_score")
                                          & F.col("confidence_score").isNotNull()
                                          & F.col("event_type").isNotNull())
    pdf = ev.select("event_type", "confidence_score").toPandas()
    for r in A.confidence_quantiles(spark, sf001).collect():
        vals = sorted(pdf[pdf.event_type == r["event_type"]].confidence_score)
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = q * len(vals)
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_incident_lookup_fails_on_unknown_ids(spark, sf001):
    from watchpost.operators.views import UnknownIncidentError
    with pytest.raises(UnknownIncidentError, match="INC-999999"):
        A.incident_evidence(spark, sf001, ["INC-000001", "INC-999999", " INC-000002"])


def test_calibration_job_fails_on_failed_check(spark):
    report = spark.createDataFrame([("cramers_v", 0.5, 0.0221, "fail")],
                                   "check string, value double, baseline double, verdict string")
    with pytest.raises(S.CalibrationFailed):
        S.enforce_calibration(report)

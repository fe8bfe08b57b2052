"""Hand-worked scoring and detection cases on small frames built here."""

import datetime as dt

from watchpost.operators import detect as D
from watchpost.operators import incidents as I

T0 = dt.datetime(2026, 7, 1, 10, 0, tzinfo=dt.timezone.utc)
LOG_DDL = ("log_id string, site_id string, zone_id string, device_id string, "
           "log_timestamp timestamp, user_id string, access_result string, reason string")
EV_DDL = ("event_id string, site_id string, zone_id string, device_id string, "
          "event_timestamp timestamp, event_type string, confidence_score double, "
          "anomaly boolean, description string")
Z = "SITE-001::ZONE-D"


def _log(i, minutes, result="denied", reason="revoked", zone=Z, micros=0):
    ts = T0 + dt.timedelta(minutes=minutes, microseconds=micros)
    return (f"LOG-{i:04d}", "SITE-001", zone, "DEV-1", ts, "USR-1", result, reason)


def _ev(i, minutes, conf, anomaly=True, zone=Z):
    return (f"EVT-{i:04d}", "SITE-001", zone, "CAM-1", T0 + dt.timedelta(minutes=minutes),
            "anomaly", conf, anomaly, "x")


def _scores(spark, cands):
    scored = I.score_candidates(I.dedup_candidates(cands))
    return sorted((r["rule"], r["risk_score"], r["risk_band"])
                  for r in scored.select("rule", "risk_score", "risk_band").collect())


def test_denial_burst_of_four_scores_67(spark):
    logs = spark.createDataFrame([_log(i, m) for i, m in enumerate([0, 5, 10, 15])], LOG_DDL)
    cands = D.detect_repeated_denials(logs)
    rows = cands.collect()
    assert len(rows) == 1 and rows[0]["linked_log_ids"] == [f"LOG-{i:04d}" for i in range(4)]
    assert _scores(spark, cands) == [("repeated_denials", 67, "high")]


def test_denial_window_bound_is_inclusive(spark):
    inside = spark.createDataFrame([_log(i, m) for i, m in enumerate([0, 30, 60])], LOG_DDL)
    assert _scores(spark, D.detect_repeated_denials(inside)) == [("repeated_denials", 64, "high")]
    late = spark.createDataFrame([_log(0, 0), _log(1, 30), _log(2, 60, micros=1)], LOG_DDL)
    assert D.detect_repeated_denials(late).count() == 0


def test_only_first_burst_per_zone_but_each_day_by_day(spark):
    rows = [_log(i, m) for i, m in enumerate([0, 5, 10])]
    rows += [_log(10 + i, 24 * 60 + m) for i, m in enumerate([0, 5, 10])]
    logs = spark.createDataFrame(rows, LOG_DDL)
    assert D.detect_repeated_denials(logs).count() == 1
    assert D.repeated_denials_by_day(logs).count() == 2


def test_invalid_does_not_count_as_denial(spark):
    logs = spark.createDataFrame(
        [_log(0, 0), _log(1, 1), _log(2, 2, "invalid", "unknown_badge")], LOG_DDL)
    assert D.detect_repeated_denials(logs).count() == 0


def test_intrusion_threshold_and_scores(spark):
    zones = spark.createDataFrame([(Z, "SITE-001", "Vault", True)],
                                  "zone_id string, site_id string, zone_name string, restricted boolean")
    evs = spark.createDataFrame(
        [_ev(1, 0, 0.849), _ev(2, 1, 0.85), _ev(3, 2, 0.95), _ev(4, 3, 1.0),
         _ev(5, 4, 0.99, anomaly=False), _ev(6, 5, float("nan"))], EV_DDL)
    assert _scores(spark, D.detect_intrusion(evs, zones)) == [
        ("intrusion_restricted", 81, "critical"), ("intrusion_restricted", 82, "critical"),
        ("intrusion_restricted", 83, "critical")]


def test_cross_anomaly_takes_first_log_in_time(spark):
    evs = spark.createDataFrame([_ev(1, 0, 0.9)], EV_DDL)
    logs = spark.createDataFrame([_log(1, -10), _log(2, 1)], LOG_DDL)
    rows = D.detect_cross_anomaly(evs, logs).collect()
    assert [r["linked_log_ids"] for r in rows] == [["LOG-0001"]]
    assert rows[0]["incident_start"] == (T0 - dt.timedelta(minutes=10)).replace(tzinfo=None)
    assert _scores(spark, D.detect_cross_anomaly(evs, logs)) == [("cross_anomaly", 75, "high")]


def test_tailgate_self_match_and_pair(spark):
    alone = spark.createDataFrame([_log(1, 0, "tailgate", "forced_door")], LOG_DDL)
    assert _scores(spark, D.detect_tailgate_door(alone)) == [("tailgate_door", 68, "high")]
    pair = spark.createDataFrame([_log(1, 0, "tailgate", "ok"), _log(2, 10, "granted", "forced_door")],
                                 LOG_DDL)
    rows = D.detect_tailgate_door(pair).collect()
    assert rows[0]["linked_log_ids"] == ["LOG-0001", "LOG-0002"]
    assert _scores(spark, D.detect_tailgate_door(pair)) == [("tailgate_door", 71, "high")]


def test_unknown_rule_without_links_scores_40_medium(spark):
    cands = spark.createDataFrame(
        [("other", "custom_rule", [], [], T0, T0, "S", "Z")],
        "incident_type string, rule string, linked_event_ids array<string>, "
        "linked_log_ids array<string>, incident_start timestamp, incident_end timestamp, "
        "site_id string, zone_id string")
    scored = I.score_candidates(cands).collect()[0]
    assert (scored["risk_score"], scored["risk_band"]) == (40, "medium")


def test_bands_at_cut_offs(spark):
    from watchpost.functions.columns import risk_band
    df = spark.createDataFrame([(s,) for s in (39, 40, 59, 60, 79, 80)], "s int")
    assert [r[0] for r in df.select(risk_band("s")).collect()] == [
        "low", "medium", "medium", "high", "high", "critical"]


def test_same_event_in_two_rules_gives_two_incidents(spark):
    zones = spark.createDataFrame([(Z, "SITE-001", "Vault", True)],
                                  "zone_id string, site_id string, zone_name string, restricted boolean")
    evs = spark.createDataFrame([_ev(1, 0, 0.9)], EV_DDL)
    logs = spark.createDataFrame([_log(1, 2)], LOG_DDL)
    inc = I.build_incidents(evs, logs, zones, T0)
    assert sorted(r["rule"] for r in inc.collect()) == ["cross_anomaly", "intrusion_restricted"]
    assert [r[0] for r in inc.orderBy("incident_id").select("incident_id").collect()] == [
        "INC-000001", "INC-000002"]


def test_score_with_event_join_matches_carried_confidence(spark):
    zones = spark.createDataFrame([(Z, "SITE-001", "Vault", True)],
                                  "zone_id string, site_id string, zone_name string, restricted boolean")
    evs = spark.createDataFrame([_ev(1, 0, 0.9), _ev(2, 3, 0.96)], EV_DDL)
    cands = D.detect_intrusion(evs, zones)
    carried = I.score_candidates(cands).select("risk_score").collect()
    joined = I.score_candidates(D.public(cands), evs).select("risk_score").collect()
    assert sorted(carried) == sorted(joined)


def test_fitted_bucket_width_gives_same_incidents(spark, sf001):
    from watchpost.operators import detect as D
    from watchpost.operators import incidents as I
    from watchpost.plans.incidents import events_of, logs_of, zones_of
    events, logs, zones = events_of(spark, sf001), logs_of(spark, sf001), zones_of(spark, sf001)
    base = D.DetectionConfig()
    fitted = base.fitted(logs, rows_per_bucket=50)
    assert fitted.bucket_us < base.bucket_us
    assert fitted.bucket_us >= base.denial_window_minutes * 60 * 1_000_000

    def key(cfg):
        cands = I.dedup_candidates(I.union_candidates(I.rule_candidates(events, logs, zones, cfg)))
        return sorted((r["rule"], tuple(r["linked_event_ids"]), tuple(r["linked_log_ids"]),
                       r["incident_start"], r["site_id"]) for r in cands.collect())
    assert key(fitted) == key(base)


def test_fit_bucket_width_bounds(spark):
    from watchpost.operators.temporal import DEFAULT_BUCKET_US, fit_bucket_us
    empty = spark.createDataFrame([], "zone_id string, log_timestamp timestamp")
    assert fit_bucket_us(empty, "zone_id", "log_timestamp", 3_600_000_000) == DEFAULT_BUCKET_US
    import datetime as dt
    t0 = dt.datetime(2026, 7, 1, 8, 0)
    # Made-up hot zone: 50 swipes within one hour.
    hot = spark.createDataFrame([("Z", t0 + dt.timedelta(seconds=i)) for i in range(50)],
                                "zone_id string, log_timestamp timestamp")
    reach = 3_600_000_000
    assert fit_bucket_us(hot, "zone_id", "log_timestamp", reach, rows_per_bucket=10) == reach
    assert fit_bucket_us(hot, "zone_id", "log_timestamp", reach,
                         rows_per_bucket=1_000_000) == DEFAULT_BUCKET_US

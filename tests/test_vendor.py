import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from watchpost.operators import vendor as V
from watchpost.plans import vendor as PV
from watchpost.plans import vendor_sql as Q
from watchpost.sources.tables import MissingColumnsError

EV_MIN = ("site_id string, zone_id string, event_timestamp string, event_type string, "
          "confidence_score string")
LOG_MIN = "site_id string, zone_id string, log_timestamp string, access_result string"


def test_reject_report_sql(spark, sf001):
    assert_same(PV.vendor_rejects(spark, sf001), Q.VENDOR_REJECTS_SQL, sf001)


def test_enum_profile_sql(spark, sf001):
    assert_same(PV.vendor_kind_values(spark, sf001), Q.VENDOR_KIND_VALUES_SQL, sf001)


def _events(spark, rows, ddl=EV_MIN, **kw):
    v = V.validate_vendor_events(spark.createDataFrame(rows, ddl), **kw)
    return {r["reason"]: r["n"] for r in V.reason_counts(v).collect()}, V.kept_rows(v)


def test_valid_anomaly_row_kept_with_description(spark):
    counts, kept = _events(spark, [("S", "S::ZONE-D", "2026-07-01T10:00:00Z", "anomaly", "0.9",
                                    "CAM9", "x")],
                           EV_MIN + ", device_id string, extra string", column_map={})
    r = kept.first()
    assert counts == {"kept": 1} and r["anomaly"] and r["extra"] == "x"
    assert r["description"] == "Camera CAM9 detected anomaly in S::ZONE-D."


def test_extra_columns_survive_and_descriptions(spark):
    rows = [("2026-07-01 10:00:00", "S", "Z", "person", "0.8", "CAM1", "fw-1")]
    ddl = "ts string, site string, zone string, kind string, conf string, device string, cam_fw string"
    counts, kept = _events(spark, rows, ddl)
    r = kept.first()
    assert counts == {"kept": 1} and r["cam_fw"] == "fw-1"
    assert r["description"] == "Camera CAM1 detected person detected in Z." and not r["anomaly"]


def test_missing_required_column_is_an_error(spark):
    with pytest.raises(MissingColumnsError, match="zone_id"):
        V.validate_vendor_events(spark.createDataFrame([("S",)], "site_id string"))
    with pytest.raises(MissingColumnsError, match="access_result"):
        V.validate_vendor_access(spark.createDataFrame([("S",)], "site_id string"))


def test_first_failure_reasons(spark):
    rows = [("S", "Z", "2026-07-01T10:00:00Z", "anomaly", "0.9"),
            (None, "Z", "2026-07-01T10:00:00Z", "anomaly", "0.9"),
            ("S", "Z", "07/01/2026 10:00", "anomaly", "0.9"),
            ("S", "Z", "2026-02-30 10:00:00", "anomaly", "0.9"),
            ("S", "Z", "2026-07-01 10:00:00+02:00", "anomaly", "NaN"),
            ("S", "Z", "2026-07-01 10:00:00", "anomaly", "0.9d"),
            ("S", "Z", "2026-07-01 10:00:00", "tamper", " 0.7 "),
            ("S", "  ", "2026-07-01 10:00:00", "tamper", "0.7")]
    counts, kept = _events(spark, rows, column_map={})
    assert counts == {"kept": 1, "missing_required": 2, "bad_timestamp": 2,
                      "bad_confidence": 2, "bad_value_event_type": 1}


def test_value_map_motion_to_anomaly(spark):
    _, kept = _events(spark, [("S", "Z", "2026-07-01T10:00:00", "motion", "0.5")], column_map={})
    r = kept.first()
    assert r["event_type"] == "anomaly" and r["anomaly"]


def test_empty_upload(spark):
    kept, counts = PV.adapt_upload(spark.createDataFrame([], "x string"),
                                   V.validate_vendor_events)
    assert kept is None and [tuple(r) for r in counts.collect()] == [("empty", 0)]


def test_access_results_and_reasons(spark):
    rows = [("S", "Z", "2026-07-01 10:00:00", "denied"), ("S", "Z", "2026-07-01 10:00:00", "fail"),
            ("S", "Z", "2026-07-01 10:00:00", "Denied"), ("S", "Z", "2026-07-01 10:00:00", "tailgated")]
    v = V.validate_vendor_access(spark.createDataFrame(rows, LOG_MIN), column_map={})
    kept = sorted((r["access_result"], r["reason"]) for r in V.kept_rows(v).collect())
    assert kept == [("denied", "revoked"), ("denied", "revoked"), ("tailgate", "forced_door")]
    assert {r["reason"]: r["n"] for r in V.reason_counts(v).collect()} == {
        "kept": 3, "bad_value_access_result": 1}


def test_two_uploaded_intrusions_without_ids_stay_two(spark):
    from watchpost.plans.vendor import incidents_from_uploads
    import datetime as dt
    rows = [("S", "S::ZONE-D", "2026-07-01T10:00:00Z", "intrusion", "0.9")] * 2
    v = V.validate_vendor_events(spark.createDataFrame(rows, EV_MIN), column_map={})
    ev = V.kept_rows(v).select(*V.EVENT_OUTPUT)
    assert ev.select("event_id").distinct().count() == 2
    zones = spark.createDataFrame([("S::ZONE-D", "S", "Vault", True)],
                                  "zone_id string, site_id string, zone_name string, restricted boolean")
    inc = incidents_from_uploads(ev, None, zones, dt.datetime(2026, 7, 2))
    assert inc.filter(F.col("rule") == "intrusion_restricted").count() == 2


def test_badge_upload_statuses_sql(spark, sf001):
    assert_same(PV.badge_upload_statuses(spark, sf001), Q.BADGE_UPLOAD_STATUSES_SQL, sf001)


def test_badge_upload_keeps_supplied_reasons_and_original_cells(spark, tmp_path):
    # Made-up export records.
    good = ("U1", 1, "2026-07-03 10:15:00", "S1", " z ", "fail", "valid", "H1")
    rows = [good, good, ("U1", 2, "2026-07-03T10:15:00Z", "S1", "Z", "granted", " ok", None),
            ("U1", 3, "07/03/2026 10:15", "S1", "Z", "granted", "ok", None), ("U1", 4, "NA", "", "Z", "x", "y", None),
            ("U2", 5, "2026-07-03 10:15:00", "S1", "Z", "GRANTED", "Expired", None)]
    ddl = "upload_id string, record_no long, ts string, site string, zone string, result string, reason string, holder string"
    upload = spark.createDataFrame(rows, ddl)
    report = {(r.upload_id, r.status): (r.n, r.samples) for r in PV.run_badge_upload(upload, str(tmp_path)).collect()}
    assert report == {("U1", "kept"): (2, []), ("U1", "bad_value_reason"): (1, [" ok"]), ("U1", "missing_required"): (1, []),
                      ("U1", "bad_timestamp"): (1, ["07/03/2026 10:15"]), ("U2", "bad_value_access_result"): (1, ["GRANTED"])}
    logs = spark.read.parquet(str(tmp_path / "access_logs")).collect()
    assert {(r.log_id, r.zone_id, r.access_result, r.reason, r.user_id) for r in logs} == {("VLG-U1-1", " z ", "denied", "ok", "H1")}
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {tuple(r[1:]) for r in bad.collect()} == set(rows[2:])
    with pytest.raises(ValueError, match="reason"):
        PV.run_badge_upload(upload.drop("reason"), str(tmp_path / "other"))


def test_uploads_keep_supplied_texts_and_original_cells(spark, tmp_path):
    # Made-up export records; the repeated one is two events.
    good = ("2026-07-01 10:00:00", "S1", "S1::ZONE-D", "intrusion", "0.9", "CAM1", "Door forced")
    bad = ("2026-07-01 10:00:00", "S1", "Z", "person", "high", "CAM1", None)
    rows = [good, good, (*good[:6], " "), (*good[:5], None, None), bad]
    columns = "ts string, site string, zone string, kind string, conf string, device string, description string"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(str(tmp_path / "camera"))
    badge = [("2026-07-01 10:00:00", "S1", "Z", "fail", "U1", reason) for reason in ("not_found", "expired", None, "lost")]
    spark.createDataFrame(badge, "ts string, site string, zone string, result string, user string, reason string") \
        .coalesce(1).write.parquet(str(tmp_path / "badge"))
    zones = spark.createDataFrame([("S1::ZONE-D", "S1", "Vault", True)], "zone_id string, site_id string, zone_name string, restricted boolean")
    uploads = [spark.read.parquet(str(tmp_path / name)) for name in ("camera", "badge")]
    events, logs = V.validate_vendor_events(uploads[0]), V.validate_vendor_access(uploads[1])
    assert "ExistingRDD" not in events._jdf.queryExecution().toString()  # the upload is not copied
    kept = V.kept_rows(events).collect()
    assert sorted(r.description or "" for r in kept) == ["", "Camera CAM1 detected anomaly in S1::ZONE-D.", "Door forced", "Door forced"]
    assert {r.event_id for r in kept} == {r.event_id for r in V.kept_rows(events).collect()} and len({r.event_id for r in kept}) == 4
    assert sorted(r.reason for r in V.kept_rows(logs).collect()) == ["expired", "revoked", "unknown_badge"]
    out = str(tmp_path / "out")
    counts = {(r.upload, r.reason): r.n for r in PV.run_upload_to_incidents(*uploads, zones, out).collect()}
    assert counts == {("camera", "kept"): 4, ("camera", "bad_confidence"): 1, ("badge", "kept"): 3, ("badge", "bad_value_reason"): 1}
    rejected = spark.read.parquet(f"{out}/camera/rejected").collect()
    assert [(r.reject_reason, tuple(r.cells)) for r in rejected] == [("bad_confidence", bad)]
    incidents = spark.read.parquet(f"{out}/incidents")
    assert incidents.filter("rule = 'intrusion_restricted'").count() == 4

"""Streaming ingest and detection on small feeds built here, odd rows included."""

import datetime as dt
import os

from watchpost.operators.normalize import canonical_log_rows, canonical_logs
from watchpost.schemas import BADGE_SWIPES, CAMERA_FEED
from watchpost.streaming import ingest as S

T0 = dt.datetime(2026, 7, 1, 8, 0, 0)


def _swipe(log_id, minute, outcome="granted", user="USR-1", zone=" z1 ", received=0, day=0):
    ts = T0 + dt.timedelta(days=day, minutes=minute)
    return (log_id, ts, "S1", zone, "DEV-1", user, outcome, 7,
            ts + dt.timedelta(seconds=30 + received))


DELIVERY_1 = [_swipe("L1", 0), _swipe("L2", 1, "denied"), _swipe("L3", 2, "??unknown??"),
              _swipe("L4", 3, user="USR-0000"), _swipe("L5", 4, None, user=None),
              _swipe("L6", 5, "Denied", zone=None), _swipe("L1", 0, received=5)]
DELIVERY_2 = [_swipe("L1", 0, received=3600), _swipe("L7", 9, "tailgated", day=1),
              _swipe("L2", 1, "denied", received=7200), _swipe("L8", 10, "invalid_credential")]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, BADGE_SWIPES).coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_ingest_with_restart_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = S.job_folder(str(tmp_path), "logs")
    for rows in (DELIVERY_1, DELIVERY_2):
        _land(spark, landing, rows)
        S.ingest_canonical_logs(S.read_feed_stream(spark, landing, max_files_per_trigger=1),
                                paths["table"], paths["checkpoint"]).awaitTermination()
    got = S.read_canonical_logs(spark, paths["table"]).collect()
    want = canonical_logs(spark.createDataFrame(DELIVERY_1 + DELIVERY_2, BADGE_SWIPES)).collect()
    assert _sorted(got) == _sorted(want)
    assert len(got) == 6 and os.path.isdir(paths["checkpoint"])


def test_replayed_batch_appends_nothing_twice(spark, tmp_path):
    table = str(tmp_path / "table")
    batch = canonical_log_rows(spark.createDataFrame(DELIVERY_1, BADGE_SWIPES))
    S.append_new_logs(batch, table)
    S.append_new_logs(batch, table)
    later = canonical_log_rows(spark.createDataFrame(DELIVERY_2, BADGE_SWIPES))
    S.append_new_logs(later, table)
    ids = [r["log_id"] for r in S.read_canonical_logs(spark, table).collect()]
    assert sorted(ids) == ["L1", "L2", "L5", "L6", "L7", "L8"]


# Detection: a restricted zone Z1 and an open zone Z2 (made-up site data).
ZONES = [("Z1", "S1", "Vault", True), ("Z2", "S1", "Lobby", False)]
ZONE_DDL = "zone_id string, site_id string, zone_name string, restricted boolean"


def _event(eid, minute, received_min, kind="intrusion", conf=0.9, zone="Z1"):
    ts = T0 + dt.timedelta(minutes=minute)
    return (eid, ts, "S1", zone, "CAM-1", kind, conf, T0 + dt.timedelta(minutes=received_min))


def _log(lid, minute, received_min, outcome="denied", zone="Z1"):
    ts = T0 + dt.timedelta(minutes=minute)
    return (lid, ts, "S1", zone, "DEV-1", "USR-1", outcome, 1,
            T0 + dt.timedelta(minutes=received_min))


CAMERA_DELIVERIES = [
    [_event("E1", 0, 1), _event("E2", 30, 31, conf=0.5)],
    [_event("E3", 300, 301), _event("E1", 0, 302),
     _event("E4", 60, 303)],
    [_event("E5", 600, 601)],
]
BADGE_DELIVERIES = [
    [_log("L1", 5, 6), _log("L2", 20, 21), _log("L3", 40, 41)],
    [_log("L4", 25, 120), _log("L5", 400, 401), _log("L6", 410, 402, "tailgated")],
    [_log("L7", 30, 700), _log("L8", 900, 901)],
]


def _oracle(spark, camera_rows, badge_rows):
    from watchpost.operators import incidents as I
    from watchpost.operators.normalize import canonical_events
    late_events = {"E4"}
    late_logs = {"L7"}
    cam = [r for r in camera_rows if r[0] not in late_events]
    badge = [r for r in badge_rows if r[0] not in late_logs]
    cands = I.dedup_candidates(I.union_candidates(I.rule_candidates(
        canonical_events(spark.createDataFrame(cam, CAMERA_FEED)),
        canonical_logs(spark.createDataFrame(badge, BADGE_SWIPES)),
        spark.createDataFrame(ZONES, ZONE_DDL))))
    return I.score_candidates(cands)


def _keys(df):
    return sorted((r["rule"], tuple(r["linked_event_ids"]), tuple(r["linked_log_ids"]),
                   r["incident_start"], r["risk_score"]) for r in df.collect())


def test_stream_detection_with_late_rows_and_restart(spark, tmp_path):
    from watchpost.streaming import detection as SD
    camera, badge = str(tmp_path / "camera"), str(tmp_path / "badge")
    job = SD.DetectionJob(str(tmp_path / "job"), spark.createDataFrame(ZONES, ZONE_DDL))
    for k, (cam_rows, badge_rows) in enumerate(zip(CAMERA_DELIVERIES, BADGE_DELIVERIES)):
        spark.createDataFrame(cam_rows, CAMERA_FEED).coalesce(1).write.mode(
            "append").parquet(camera)
        _land(spark, badge, badge_rows)
        SD.start_detection(job, SD.feeds_stream(spark, camera, badge, 1)).awaitTermination()
        if k == 1:
            # Part way through, emitted incidents are never repeated.
            partial = SD.read_incidents(spark, job)
            assert partial.select("incident_id").distinct().count() == partial.count()
    SD.flush(spark, job)
    SD.flush(spark, job)
    got = SD.read_incidents(spark, job)
    cam_all = [r for d in CAMERA_DELIVERIES for r in d]
    badge_all = [r for d in BADGE_DELIVERIES for r in d]
    assert _keys(got) == _keys(_oracle(spark, cam_all, badge_all))
    counts = {r["feed"]: r["n_late"] for r in SD.late_row_counts(spark, job).collect()}
    # E4 and the re-delivered copy of E1 are late; so is L7.
    assert counts == {"camera": 2, "badge": 1}


def test_replay_keeps_a_row_without_timestamp_once(spark, tmp_path):
    table = str(tmp_path / "table")
    # A made-up swipe with no log time, beside an ordinary one.
    rows = [("L1", None, "S1", "z1", "DEV-1", "USR-1", "granted", 7, T0), _swipe("L2", 1)]
    batch = canonical_log_rows(spark.createDataFrame(rows, BADGE_SWIPES))
    S.append_new_logs(batch, table)
    S.append_new_logs(batch, table)
    ids = sorted(r["log_id"] for r in S.read_canonical_logs(spark, table).collect())
    assert ids == ["L1", "L2"]


def test_counts_and_repair_across_restarts(spark, tmp_path):
    from collections import Counter

    from watchpost.operators.normalize import canonical_event_rows
    from watchpost.streaming import board, repair
    from watchpost.streaming import detection as SD
    camera, badge = str(tmp_path / "camera"), str(tmp_path / "badge")
    job = SD.DetectionJob(str(tmp_path / "job"), spark.createDataFrame(ZONES, ZONE_DDL))
    assert board.read_incident_counts(spark, job).count() == 0

    def counted():
        board.start_incident_counts(spark, job).awaitTermination()
        got = {(r.site_id, r.risk_band): r.n_incidents for r in board.read_incident_counts(spark, job).collect()}
        assert got == Counter((r.site_id, r.risk_band) for r in SD.read_incidents(spark, job).collect())

    for cam_rows, badge_rows in zip(CAMERA_DELIVERIES, BADGE_DELIVERIES):
        spark.createDataFrame(cam_rows, CAMERA_FEED).coalesce(1).write.mode("append").parquet(camera)
        _land(spark, badge, badge_rows)
        SD.start_detection(job, SD.feeds_stream(spark, camera, badge, 1)).awaitTermination()
        counted()
    SD.flush(spark, job)
    counted()
    counted()

    cam_all = spark.createDataFrame([r for d in CAMERA_DELIVERIES for r in d], CAMERA_FEED)
    badge_all = spark.createDataFrame([r for d in BADGE_DELIVERIES for r in d], BADGE_SWIPES)
    true = repair.recount(canonical_event_rows(cam_all), canonical_log_rows(badge_all), job.zones)
    before = SD.read_incidents(spark, job).count()
    changes = Counter(r.change for r in repair.repair_incidents(job, true).collect())
    # E4 came too late for its own incident, and L7 belongs to the burst of Z1.
    assert changes == {"added": 2, "withdrawn": 1}
    assert before - changes["withdrawn"] + changes["added"] == true.count()
    assert _keys(SD.read_incidents(spark, job)) == _keys(true)
    SD.flush(spark, job)
    assert _keys(SD.read_incidents(spark, job)) == _keys(true)
    assert repair.repair_incidents(job, true.filter("rule != 'repeated_denials'")).count() == 1
    assert repair.repair_incidents(job, true).first().change == "added"
    assert repair.repair_incidents(job, true).isEmpty() and _keys(SD.read_incidents(spark, job)) == _keys(true)



def test_late_rows_by_received_order(spark):
    import random

    from watchpost.streaming import detection as SD
    # Made-up swipes: some received at one time, some two hours late to the second, one without an event time.
    pick = random.Random(3)
    rows = []
    for i in range(3_000):
        received = T0 + dt.timedelta(seconds=pick.randrange(9_000) // 5 * 5)
        delay = pick.choice([0, 1, 20, 7_200, 7_210, 7_230, pick.randrange(9_000)])
        rows.append((f"L{i}", received - dt.timedelta(seconds=delay), "S1", "z1", "DEV-1", "USR-1", "denied", 7, received))
    rows.append(("L-none", None, "S1", "z1", "DEV-1", "USR-1", "denied", 7, T0 + dt.timedelta(hours=1)))
    rows.sort(key=lambda r: r[-1])
    late = set()
    for row in rows:
        before = [r[1] for r in rows if r[-1] < row[-1] and r[1]]
        if row[1] and before and row[1] < max(before) - dt.timedelta(hours=2):
            late.add(row[0])
    assert 100 < len(late) < 2_900
    found, clock = set(), SD.Clock()
    for part in (rows[:1_203], rows[1_203:]):
        marked = SD.mark_late(spark.createDataFrame(part, BADGE_SWIPES), SD.BADGE, clock, SD.DEFAULT_LATENESS_US)
        got = marked.select("log_id", "_late").collect()
        assert sorted(r.log_id for r in got) == sorted(r[0] for r in part)
        found |= {r.log_id for r in got if r._late}
        clock, count = SD.advance_clock(marked, clock)
        assert count == sum(r._late for r in got)
    assert found == late


def test_detection_writes_each_date_in_one_piece(spark, tmp_path):
    from watchpost.streaming import detection as SD
    job = SD.DetectionJob(str(tmp_path / "job"), spark.createDataFrame(ZONES, ZONE_DDL))
    swipes = [_swipe(f"L{day}-{i}", i, "denied", day=day) for day in range(6) for i in range(40)]
    logs = canonical_log_rows(spark.createDataFrame(swipes, BADGE_SWIPES).repartition(8))
    SD._accept(job, SD.BADGE, logs)
    files = [len([f for f in names if f.endswith(".parquet")]) for at, _, names in os.walk(job.path("accepted_badge")) if "_d=" in at]
    assert files == [1] * 6

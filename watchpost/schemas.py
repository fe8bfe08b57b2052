"""Declared schemas of raw inputs and canonical tables."""

from pyspark.sql import types as T

S, TS, D, B, I, L = (T.StringType(), T.TimestampType(), T.DoubleType(),
                     T.BooleanType(), T.IntegerType(), T.LongType())
STR_ARRAY = T.ArrayType(T.StringType())


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAMERA_FEED = struct(("event_id", S), ("event_timestamp", TS), ("site_id", S), ("zone_id", S),
                     ("device_id", S), ("event_type", S), ("confidence_score", D),
                     ("received_at", TS))
BADGE_SWIPES = struct(("log_id", S), ("log_timestamp", TS), ("site_id", S), ("zone_id", S),
                      ("device_id", S), ("user_id", S), ("outcome", S), ("badge_id", L),
                      ("received_at", TS))
ZONES = struct(("zone_id", S), ("site_id", S), ("zone_name", S), ("restricted", B))
DEVICES = struct(("device_id", S), ("site_id", S), ("zone_id", S), ("device_type", S))
BADGE_HOLDERS = struct(("user_id", S), ("badge_id", L), ("site_id", S), ("role", S),
                       ("authorized_zones", STR_ARRAY), ("valid_from", TS))
VENDOR_CAMERA = struct(("upload_id", S), ("ts", S), ("site", S), ("zone", S), ("kind", S),
                       ("conf", S), ("device", S), ("cam_fw", S))
VENDOR_BADGE = struct(("upload_id", S), ("record_no", L), ("ts", S), ("site", S), ("zone", S),
                      ("result", S), ("reason", S), ("holder", S))
ACTION_RULES = struct(("name", S), ("side_effect", B), ("allow", B), ("require_human", B),
                      ("constraints", S), ("require_fields", STR_ARRAY), ("block_reason", S))
PROPOSED_ACTIONS = struct(("turn_id", S), ("step_index", I), ("action", S), ("reason", S),
                          ("expected_side_effect", B), ("args", S), ("proposed_at", TS),
                          ("analyst_id", S))
APPROVALS = struct(("turn_id", S), ("step_index", I), ("action", S), ("approver", S),
                   ("granted", B), ("note", S), ("decided_at", TS))
AUDIT_LINES = struct(("chain_id", S), ("line", S))
KB_LINES = struct(("line_no", L), ("line", S))
TURN_HISTORY = struct(("user_id", S), ("turn_id", S), ("seq", I), ("ts", TS), ("kind", S),
                      ("content", S))
EMBEDDINGS = struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

CANONICAL_EVENTS = struct(("event_id", S), ("site_id", S), ("zone_id", S), ("device_id", S),
                          ("event_timestamp", TS), ("event_type", S), ("confidence_score", D),
                          ("anomaly", B), ("description", S))
CANONICAL_LOGS = struct(("log_id", S), ("site_id", S), ("zone_id", S), ("device_id", S),
                        ("log_timestamp", TS), ("user_id", S), ("access_result", S),
                        ("reason", S))
CANDIDATE_COLUMNS = ["incident_type", "rule", "linked_event_ids", "linked_log_ids",
                     "incident_start", "incident_end", "site_id", "zone_id"]
INCIDENT_COLUMNS = ["incident_id", "site_id", "zone_id", "incident_start", "incident_end",
                    "incident_type", "linked_event_ids", "linked_log_ids", "risk_score",
                    "risk_band", "summary_text", "recommended_action", "citation_doc_ids",
                    "human_review_required", "created_at", "rule"]

RAW_TABLES = {
    "camera_feed": CAMERA_FEED, "badge_swipes": BADGE_SWIPES, "zones": ZONES,
    "holder_swipes": BADGE_SWIPES,
    "devices": DEVICES, "badge_holders": BADGE_HOLDERS, "vendor_camera": VENDOR_CAMERA,
    "vendor_badge": VENDOR_BADGE,
    "action_rules": ACTION_RULES, "proposed_actions": PROPOSED_ACTIONS,
    "approvals": APPROVALS, "audit_lines": AUDIT_LINES, "kb_lines": KB_LINES,
    "turn_history": TURN_HISTORY, "embeddings": EMBEDDINGS,
}

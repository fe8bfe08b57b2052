"""Reference SQL (DuckDB dialect) for the audit-log and history jobs."""

AUDIT_ENVELOPES_SQL = r"""
WITH p AS (
  SELECT chain_id, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS parsed
  FROM audit_lines
),
q AS (SELECT *, CASE WHEN parsed THEN line END AS obj FROM p)
SELECT chain_id, parsed,
       TRY_CAST(json_extract(obj, '$.seq') AS BIGINT) AS seq,
       json_extract_string(obj, '$.kind') AS kind,
       json_extract_string(obj, '$.node') AS node,
       json_extract_string(obj, '$.actor') AS actor,
       try_strptime(json_extract_string(obj, '$.ts'), '%Y-%m-%dT%H:%M:%SZ') AS ts,
       json_extract_string(obj, '$.prev_hash') AS prev_hash,
       json_extract_string(obj, '$.this_hash') AS this_hash,
       line
FROM q"""

RECENT_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT user_id, turn_id, seq, ts, kind, content FROM turn_history),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY ts DESC, seq DESC, turn_id DESC) AS rn FROM h),
t AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS k FROM r WHERE rn <= 5)
SELECT user_id, (k - rn + 1)::INTEGER AS pos, turn_id, seq, ts, kind, content FROM t"""

OWNER_TURN_HISTORY_SQL = """
SELECT DISTINCT user_id, turn_id, seq, ts, kind, content FROM turn_history
WHERE user_id = 'ANL-000001'"""

RETENTION_REPORT_SQL = r"""
WITH a AS (
  SELECT try_strptime(json_extract_string(
           CASE WHEN coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
                THEN line END, '$.ts'), '%Y-%m-%dT%H:%M:%SZ') AS ts
  FROM audit_lines
),
cut AS (SELECT TIMESTAMPTZ '2026-11-15 00:00:00+00' AS as_of)
SELECT 'badge_swipes' AS table_name,
       count(*) FILTER (WHERE log_timestamp < (SELECT as_of FROM cut) - INTERVAL 90 DAY)::BIGINT
         AS n_removed,
       count(*) FILTER (WHERE NOT coalesce(log_timestamp < (SELECT as_of FROM cut)
                                           - INTERVAL 90 DAY, false))::BIGINT AS n_kept
FROM badge_swipes
UNION ALL
SELECT 'camera_feed',
       count(*) FILTER (WHERE event_timestamp < (SELECT as_of FROM cut) - INTERVAL 180 DAY),
       count(*) FILTER (WHERE NOT coalesce(event_timestamp < (SELECT as_of FROM cut)
                                           - INTERVAL 180 DAY, false))
FROM camera_feed
UNION ALL
SELECT 'audit_lines',
       count(*) FILTER (WHERE ts < TIMESTAMP '2026-11-15 00:00:00' - INTERVAL 365 DAY),
       count(*) FILTER (WHERE NOT coalesce(ts < TIMESTAMP '2026-11-15 00:00:00'
                                           - INTERVAL 365 DAY, false))
FROM a
UNION ALL
SELECT 'turn_history',
       count(*) FILTER (WHERE ts < (SELECT as_of FROM cut) - INTERVAL 30 DAY),
       count(*) FILTER (WHERE NOT coalesce(ts < (SELECT as_of FROM cut) - INTERVAL 30 DAY,
                                           false))
FROM turn_history"""

"""Reference SQL (DuckDB dialect) stating what the incident jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names; tests compare the Spark jobs against them.
"""

# Canonical events and logs, as common table expressions.
CANONICAL_CTES = r"""
ev_raw AS (
  SELECT DISTINCT ON (event_id) event_id, site_id, zone_id, device_id, event_timestamp,
         event_type, confidence_score
  FROM camera_feed
),
ev AS (
  SELECT event_id, site_id,
         upper(regexp_replace(zone_id, '^\s+|\s+$', '', 'g')) AS zone_id,
         device_id, event_timestamp,
         CASE event_type WHEN 'intrusion' THEN 'anomaly'
              WHEN 'normal_motion' THEN 'person_detected' WHEN 'loitering' THEN 'person_detected'
              WHEN 'object_left' THEN 'person_detected' WHEN 'tailgating' THEN 'person_detected'
              ELSE event_type END AS event_type,
         confidence_score,
         coalesce(event_type IN ('intrusion', 'anomaly'), false)
           OR (coalesce(event_type = 'loitering', false) AND confidence_score IS NOT NULL
               AND NOT isnan(confidence_score) AND confidence_score >= 0.80) AS anomaly
  FROM ev_raw
),
events AS (
  SELECT *, 'Camera ' || device_id || ' detected ' || replace(event_type, '_', ' ')
            || ' in ' || zone_id || '.' AS description
  FROM ev
),
lg_raw AS (
  SELECT DISTINCT ON (log_id) log_id, site_id, zone_id, device_id, log_timestamp, user_id, outcome
  FROM badge_swipes
  WHERE outcome IS DISTINCT FROM '??unknown??' AND user_id IS DISTINCT FROM 'USR-0000'
),
lg AS (
  SELECT log_id, site_id, upper(regexp_replace(zone_id, '^\s+|\s+$', '', 'g')) AS zone_id,
         device_id, log_timestamp, user_id,
         CASE outcome WHEN 'granted' THEN 'granted' WHEN 'denied' THEN 'denied'
              WHEN 'invalid_credential' THEN 'invalid' WHEN 'tailgated' THEN 'tailgate'
              ELSE 'invalid' END AS access_result
  FROM lg_raw
),
logs AS (
  SELECT *, CASE access_result WHEN 'granted' THEN 'ok' WHEN 'denied' THEN 'revoked'
                 WHEN 'invalid' THEN 'unknown_badge' ELSE 'forced_door' END AS reason
  FROM lg
)"""

CANONICAL_EVENTS_SQL = "WITH " + CANONICAL_CTES + """
SELECT event_id, site_id, zone_id, device_id, event_timestamp, event_type, confidence_score,
       anomaly, description FROM events"""

CANONICAL_LOGS_SQL = "WITH " + CANONICAL_CTES + """
SELECT log_id, site_id, zone_id, device_id, log_timestamp, user_id, access_result, reason
FROM logs"""

# The four rules' candidates with rank, within-rule order and linked confidence.
CANDIDATE_CTES = CANONICAL_CTES + r""",
d1 AS (
  SELECT 'suspected_unauthorized_entry' AS incident_type, 'intrusion_restricted' AS rule,
         [event_id] AS linked_event_ids, []::VARCHAR[] AS linked_log_ids,
         event_timestamp AS incident_start, event_timestamp AS incident_end, site_id, zone_id,
         1 AS rule_rank, NULL::TIMESTAMPTZ AS ord_ts, event_id AS ord_id
  FROM events
  WHERE anomaly AND confidence_score IS NOT NULL AND NOT isnan(confidence_score)
    AND confidence_score >= 0.85
    AND zone_id IN (SELECT zone_id FROM zones WHERE restricted)
),
den AS (
  SELECT zone_id, site_id, log_id, log_timestamp FROM logs
  WHERE access_result = 'denied' AND zone_id IS NOT NULL
),
den_lead AS (
  SELECT *, lead(log_timestamp, 2) OVER (PARTITION BY zone_id ORDER BY log_timestamp, log_id) AS l2,
         row_number() OVER (PARTITION BY zone_id ORDER BY log_timestamp, log_id) AS rn_all
  FROM den
),
den_start AS (
  SELECT zone_id, log_timestamp AS t, log_id AS id FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY log_timestamp, log_id) AS rn
    FROM den_lead WHERE l2 <= log_timestamp + INTERVAL 60 MINUTE) WHERE rn = 1
),
d2 AS (
  SELECT 'repeated_badge_denials' AS incident_type, 'repeated_denials' AS rule,
         []::VARCHAR[] AS linked_event_ids,
         list(d.log_id ORDER BY d.log_timestamp, d.log_id) AS linked_log_ids,
         s.t AS incident_start, max(d.log_timestamp) AS incident_end,
         (SELECT f.site_id FROM den_lead f WHERE f.zone_id = s.zone_id AND f.rn_all = 1) AS site_id,
         s.zone_id, 2 AS rule_rank, NULL::TIMESTAMPTZ AS ord_ts, s.zone_id AS ord_id
  FROM den_start s JOIN den d ON d.zone_id = s.zone_id
   AND (d.log_timestamp > s.t OR (d.log_timestamp = s.t AND d.log_id >= s.id))
   AND d.log_timestamp <= s.t + INTERVAL 60 MINUTE
  GROUP BY s.zone_id, s.t
),
d3 AS (
  SELECT 'cross_anomaly_correlation' AS incident_type, 'cross_anomaly' AS rule,
         [event_id] AS linked_event_ids, [log_id] AS linked_log_ids,
         least(event_timestamp, log_timestamp) AS incident_start,
         greatest(event_timestamp, log_timestamp) AS incident_end, site_id, zone_id,
         3 AS rule_rank, NULL::TIMESTAMPTZ AS ord_ts, event_id AS ord_id
  FROM (
    SELECT e.event_id, e.site_id, e.zone_id, e.event_timestamp, l.log_id, l.log_timestamp,
           row_number() OVER (PARTITION BY e.event_id ORDER BY l.log_timestamp, l.log_id) AS rn
    FROM events e JOIN logs l ON e.zone_id = l.zone_id
     AND l.access_result IN ('denied', 'invalid', 'tailgate')
     AND l.log_timestamp BETWEEN e.event_timestamp - INTERVAL 10 MINUTE
                             AND e.event_timestamp + INTERVAL 10 MINUTE
    WHERE e.anomaly) WHERE rn = 1
),
d4 AS (
  SELECT 'tailgate_door_activity' AS incident_type, 'tailgate_door' AS rule,
         []::VARCHAR[] AS linked_event_ids,
         CASE WHEN log_id = m_id THEN [log_id] ELSE [log_id, m_id] END AS linked_log_ids,
         log_timestamp AS incident_start, m_ts AS incident_end, site_id, zone_id,
         4 AS rule_rank, log_timestamp AS ord_ts, log_id AS ord_id
  FROM (
    SELECT t.log_id, t.site_id, t.zone_id, t.log_timestamp, m.log_id AS m_id,
           m.log_timestamp AS m_ts,
           row_number() OVER (PARTITION BY t.log_id ORDER BY m.log_timestamp, m.log_id) AS rn
    FROM logs t JOIN logs m ON t.zone_id = m.zone_id AND m.reason = 'forced_door'
     AND m.log_timestamp BETWEEN t.log_timestamp AND t.log_timestamp + INTERVAL 10 MINUTE
    WHERE t.access_result = 'tailgate') WHERE rn = 1
),
cand_all AS (
  SELECT * FROM d1 UNION ALL SELECT * FROM d2 UNION ALL SELECT * FROM d3 UNION ALL SELECT * FROM d4
),
cand AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rule, list_sort(linked_event_ids), list_sort(linked_log_ids)
      ORDER BY rule_rank, ord_ts NULLS FIRST, ord_id) AS rn
    FROM cand_all) WHERE rn = 1
),
cand_conf AS (
  SELECT c.rule, c.linked_event_ids, c.linked_log_ids, avg(e.confidence_score) AS m
  FROM (SELECT rule, linked_event_ids, linked_log_ids, unnest(linked_event_ids) AS eid FROM cand) c
  JOIN events e ON e.event_id = c.eid
  WHERE e.confidence_score IS NOT NULL AND NOT isnan(e.confidence_score)
  GROUP BY ALL
),
scored AS (
  SELECT c.*, least(trunc(
           CASE c.rule WHEN 'intrusion_restricted' THEN 70 WHEN 'repeated_denials' THEN 55
                WHEN 'cross_anomaly' THEN 60 WHEN 'tailgate_door' THEN 65 ELSE 40 END
           + least(3 * (len(c.linked_event_ids) + len(c.linked_log_ids)), 15)
           + least(10 * coalesce(cc.m, 0), 10)), 100)::INTEGER AS risk_score
  FROM cand c LEFT JOIN cand_conf cc
    ON cc.rule = c.rule AND cc.linked_event_ids = c.linked_event_ids
   AND cc.linked_log_ids = c.linked_log_ids
),
banded AS (
  SELECT *, CASE WHEN risk_score >= 80 THEN 'critical' WHEN risk_score >= 60 THEN 'high'
                 WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS risk_band
  FROM scored
),
incidents AS (
  SELECT printf('INC-%06d', row_number() OVER (ORDER BY rule_rank, ord_ts NULLS FIRST, ord_id))
           AS incident_id,
         site_id, zone_id, incident_start, incident_end, incident_type, linked_event_ids,
         linked_log_ids, risk_score, risk_band, '' AS summary_text, '' AS recommended_action,
         []::VARCHAR[] AS citation_doc_ids, risk_band = 'critical' AS human_review_required,
         TIMESTAMPTZ '2026-10-01 00:00:00+00' AS created_at, rule
  FROM banded
)"""

_CANDIDATE_COLS = ("incident_type, rule, linked_event_ids, linked_log_ids, incident_start, "
                   "incident_end, site_id, zone_id")

INTRUSION_CANDIDATES_SQL = f"WITH {CANDIDATE_CTES} SELECT {_CANDIDATE_COLS} FROM d1"
REPEATED_DENIAL_CANDIDATES_SQL = f"WITH {CANDIDATE_CTES} SELECT {_CANDIDATE_COLS} FROM d2"
CROSS_ANOMALY_CANDIDATES_SQL = f"WITH {CANDIDATE_CTES} SELECT {_CANDIDATE_COLS} FROM d3"
TAILGATE_CANDIDATES_SQL = f"WITH {CANDIDATE_CTES} SELECT {_CANDIDATE_COLS} FROM d4"
DEDUPLICATED_CANDIDATES_SQL = f"WITH {CANDIDATE_CTES} SELECT {_CANDIDATE_COLS} FROM cand"
SCORED_CANDIDATES_SQL = f"""WITH {CANDIDATE_CTES}
SELECT rule, linked_event_ids, linked_log_ids, risk_score, risk_band,
       risk_band = 'critical' AS human_review_required FROM banded"""
INCIDENTS_SQL = f"WITH {CANDIDATE_CTES} SELECT * FROM incidents"

REPEATED_DENIALS_PER_DAY_SQL = "WITH " + CANONICAL_CTES + r""",
den AS (
  SELECT zone_id, (log_timestamp AT TIME ZONE 'UTC')::DATE AS day, site_id, log_id, log_timestamp
  FROM logs WHERE access_result = 'denied' AND zone_id IS NOT NULL
),
den_lead AS (
  SELECT *, lead(log_timestamp, 2) OVER w AS l2, row_number() OVER w AS rn_all
  FROM den WINDOW w AS (PARTITION BY zone_id, day ORDER BY log_timestamp, log_id)
),
den_start AS (
  SELECT zone_id, day, log_timestamp AS t, log_id AS id FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id, day ORDER BY log_timestamp, log_id) AS rn
    FROM den_lead WHERE l2 <= log_timestamp + INTERVAL 60 MINUTE) WHERE rn = 1
)
SELECT s.zone_id, s.day, 'repeated_badge_denials' AS incident_type, 'repeated_denials' AS rule,
       []::VARCHAR[] AS linked_event_ids,
       list(d.log_id ORDER BY d.log_timestamp, d.log_id) AS linked_log_ids,
       s.t AS incident_start, max(d.log_timestamp) AS incident_end,
       (SELECT f.site_id FROM den_lead f WHERE f.zone_id = s.zone_id AND f.day = s.day
         AND f.rn_all = 1) AS site_id
FROM den_start s JOIN den d ON d.zone_id = s.zone_id AND d.day = s.day
 AND (d.log_timestamp > s.t OR (d.log_timestamp = s.t AND d.log_id >= s.id))
 AND d.log_timestamp <= s.t + INTERVAL 60 MINUTE
GROUP BY s.zone_id, s.day, s.t"""

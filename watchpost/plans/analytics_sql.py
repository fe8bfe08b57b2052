"""Reference SQL (DuckDB dialect) for the profile, rollup, calibration and view jobs."""

from watchpost.plans.incidents_sql import CANDIDATE_CTES, CANONICAL_CTES

FEED_HEALTH_SQL = "WITH " + CANONICAL_CTES + """,
drops AS (
  SELECT count(*) AS n FROM (
    SELECT log_id FROM badge_swipes GROUP BY log_id
    HAVING bool_and(outcome IS NOT DISTINCT FROM '??unknown??'
                    OR user_id IS NOT DISTINCT FROM 'USR-0000'))
)
SELECT (SELECT count(*) FROM events)::BIGINT AS n_events,
       (SELECT count(*) FILTER (WHERE anomaly) FROM events)::BIGINT AS n_anomalies,
       (SELECT count(*) FILTER (WHERE anomaly) FROM events) / (SELECT count(*) FROM events)
         AS anomaly_rate,
       (SELECT count(*) FILTER (WHERE anomaly AND NOT isnan(confidence_score)
                                AND confidence_score >= 0.85) FROM events)::BIGINT
         AS n_high_conf_anomalies,
       (SELECT count(*) FROM logs)::BIGINT AS n_logs,
       (SELECT count(*) FILTER (WHERE access_result = 'granted') FROM logs)::BIGINT AS n_granted,
       (SELECT count(*) FILTER (WHERE access_result = 'denied') FROM logs)::BIGINT AS n_denied,
       (SELECT count(*) FILTER (WHERE access_result = 'invalid') FROM logs)::BIGINT AS n_invalid,
       (SELECT count(*) FILTER (WHERE access_result = 'tailgate') FROM logs)::BIGINT AS n_tailgate,
       (SELECT n FROM drops)::BIGINT AS n_sentinel_dropped,
       (SELECT count(DISTINCT site_id) FROM (SELECT site_id FROM events UNION ALL
                                             SELECT site_id FROM logs))::BIGINT AS n_sites"""

DEVICE_LAYOUT_SQL = """
SELECT d.device_id, d.device_type, d.site_id, d.zone_id, z.zone_name, z.restricted
FROM devices d LEFT JOIN zones z ON z.zone_id = d.zone_id"""

ZONE_DAILY_ACTIVITY_SQL = "WITH " + CANONICAL_CTES + """,
d AS (SELECT (log_timestamp AT TIME ZONE 'UTC')::DATE AS day, site_id, zone_id, access_result
      FROM logs),
r AS (
  SELECT day, site_id, zone_id, GROUPING(day, site_id, zone_id) AS g, count(*) AS n_total,
         count(*) FILTER (WHERE access_result = 'granted') AS n_granted,
         count(*) FILTER (WHERE access_result = 'denied') AS n_denied,
         count(*) FILTER (WHERE access_result = 'invalid') AS n_invalid,
         count(*) FILTER (WHERE access_result = 'tailgate') AS n_tailgate
  FROM d GROUP BY ROLLUP (day, site_id, zone_id)
)
SELECT day, site_id, zone_id,
       CASE g WHEN 0 THEN 'zone' WHEN 1 THEN 'site' ELSE 'day' END AS level,
       n_total::BIGINT AS n_total, n_granted::BIGINT AS n_granted, n_denied::BIGINT AS n_denied,
       n_invalid::BIGINT AS n_invalid, n_tailgate::BIGINT AS n_tailgate
FROM r WHERE g IN (0, 1, 3)"""

CROSSTAB_CTE = CANONICAL_CTES + """,
flags AS (
  SELECT contains(zone_id, 'ZONE-')
           AND trim(split_part(zone_id, 'ZONE-', -1)) = 'D' AS restricted,
         access_result IN ('denied', 'invalid', 'tailgate') AS unusual
  FROM logs WHERE zone_id IS NOT NULL
),
grid AS (SELECT * FROM (VALUES (false), (true)) a(restricted),
                       (VALUES (false), (true)) b(unusual)),
crosstab AS (
  SELECT g.restricted, g.unusual, count(f.restricted)::BIGINT AS n
  FROM grid g LEFT JOIN flags f ON f.restricted = g.restricted AND f.unusual = g.unusual
  GROUP BY ALL
)"""

RESTRICTED_UNUSUAL_CROSSTAB_SQL = "WITH " + CROSSTAB_CTE + " SELECT * FROM crosstab"

ANOMALY_RECALL_SQL = "WITH " + CANONICAL_CTES + """
SELECT 0.85::DOUBLE AS threshold, count(*)::BIGINT AS n_anomalies,
       count(*) FILTER (WHERE NOT isnan(confidence_score) AND confidence_score >= 0.85)::BIGINT
         AS n_recalled,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (
         WHERE NOT isnan(confidence_score) AND confidence_score >= 0.85) / count(*) END AS recall
FROM events WHERE anomaly"""

THRESHOLD_SWEEP_SQL = "WITH " + CANONICAL_CTES + """,
grid AS (SELECT round(0.50 + 0.05 * i, 2)::DOUBLE AS threshold FROM range(10) t(i)),
an AS (SELECT e.confidence_score AS c, coalesce(z.restricted, false) AS r
       FROM events e LEFT JOIN zones z ON z.zone_id = e.zone_id AND z.restricted
       WHERE e.anomaly)
SELECT g.threshold,
       count(*) FILTER (WHERE NOT isnan(c) AND c >= g.threshold)::BIGINT AS n_recalled,
       count(*) FILTER (WHERE NOT isnan(c) AND c >= g.threshold)
         / nullif((SELECT count(*) FROM an), 0) AS recall,
       count(*) FILTER (WHERE NOT isnan(c) AND c >= g.threshold AND r)::BIGINT AS n_intrusions
FROM grid g LEFT JOIN an ON true GROUP BY g.threshold"""

INCIDENT_SUMMARY_COUNTS_SQL = "WITH " + CANDIDATE_CTES + """
SELECT 'band' AS dimension, risk_band AS value, count(*)::BIGINT AS n FROM incidents GROUP BY 2
UNION ALL
SELECT 'rule', rule, count(*)::BIGINT FROM incidents GROUP BY 2
UNION ALL
SELECT 'review', 'true', (SELECT count(*) FILTER (WHERE human_review_required)
                          FROM incidents)::BIGINT"""

INCIDENT_EXAMPLES_SQL = "WITH " + CANDIDATE_CTES + """
SELECT risk_band, incident_type, incident_id, zone_id, risk_score, incident_start FROM (
  SELECT *, row_number() OVER (PARTITION BY risk_band, incident_type ORDER BY incident_id) AS rn
  FROM incidents) WHERE rn = 1"""

INCIDENT_EVIDENCE_SQL = "WITH " + CANDIDATE_CTES + """
SELECT incident_id, incident_type, zone_id, incident_start, incident_end, linked_event_ids,
       linked_log_ids, risk_score, risk_band
FROM incidents WHERE incident_id IN (SELECT printf('INC-%06d', i) FROM range(1, 11) t(i))"""

ANALYST_WORKLIST_SQL = "WITH " + CANDIDATE_CTES + """
SELECT row_number() OVER (ORDER BY incident_id)::INTEGER AS pos, incident_id, incident_type,
       risk_band, risk_score, zone_id, substring(summary_text, 1, 90) AS summary_preview,
       substring(recommended_action, 1, 60) AS action_preview
FROM incidents ORDER BY incident_id LIMIT 50"""

RISK_QUEUE_SQL = "WITH " + CANDIDATE_CTES + """
SELECT row_number() OVER (ORDER BY risk_score DESC, incident_start, incident_id)::INTEGER AS pos,
       incident_id, risk_score, risk_band, incident_type, zone_id, incident_start
FROM incidents ORDER BY risk_score DESC, incident_start, incident_id LIMIT 100"""

PLANNER_BRIEFS_SQL = "WITH " + CANDIDATE_CTES + """
SELECT incident_id,
       'Incident ' || incident_id || ' (' || incident_type || '), risk_band=' || risk_band
       || ', risk_score=' || risk_score || ', zone=' || zone_id || '. Linked events: '
       || coalesce(nullif(array_to_string(linked_event_ids, ','), ''), 'none')
       || '; linked logs: ' || coalesce(nullif(array_to_string(linked_log_ids, ','), ''), 'none')
       || '.' AS brief
FROM incidents"""

RETRIEVAL_QUERIES_SQL = "WITH " + CANDIDATE_CTES + """
SELECT incident_id,
       incident_type || ' in zone ' || zone_id || '; events '
       || array_to_string(linked_event_ids, ',') || '; logs '
       || array_to_string(linked_log_ids, ',') AS query_text,
       CASE incident_type WHEN 'suspected_unauthorized_entry' THEN 'intrusion'
            WHEN 'repeated_badge_denials' THEN 'denials'
            WHEN 'cross_anomaly_correlation' THEN 'correlation'
            WHEN 'tailgate_door_activity' THEN 'tailgate' END AS category
FROM incidents"""

SCRIPTED_TRIAGE_PLAN_SQL = "WITH " + CANDIDATE_CTES + """,
steps AS (SELECT * FROM (VALUES (0, 'incident.fuse'), (1, 'incident.score'),
                                (2, 'sop.retrieve'), (3, 'incident.summarize')) s(i, a))
SELECT incident_id, i AS step_index, a AS action, NULL::INTEGER AS risk_band_score
FROM incidents, steps
UNION ALL
SELECT incident_id, 4, 'incident.escalate', risk_score FROM incidents WHERE risk_band = 'critical'"""

ZONE_CASES_SQL = "WITH " + CANDIDATE_CTES + """,
o AS (
  SELECT *, max(incident_end) OVER (PARTITION BY zone_id ORDER BY incident_start, incident_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM incidents
),
c AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR incident_start > before + INTERVAL 10 MINUTE)
            OVER (PARTITION BY zone_id ORDER BY incident_start, incident_id
                  ROWS UNBOUNDED PRECEDING) AS n
  FROM o
)
SELECT zone_id, min(incident_start) AS case_start, max(incident_end) AS case_end,
       count(*) AS n_incidents, list_sort(list(DISTINCT rule)) AS rules,
       list(incident_id ORDER BY incident_id) AS incident_ids, max(risk_score) AS top_risk_score,
       arg_max(risk_band, risk_score) AS top_risk_band
FROM c GROUP BY zone_id, n"""

SITE_HOUR_ROLLUP_SQL = "WITH " + CANDIDATE_CTES + """
SELECT site_id, rule, date_trunc('hour', incident_start) AS hour, count(*) AS n_incidents,
       count(*) FILTER (WHERE risk_band = 'critical') AS n_critical,
       count(*) FILTER (WHERE risk_band = 'high') AS n_high,
       count(*) FILTER (WHERE risk_band = 'medium') AS n_medium,
       count(*) FILTER (WHERE risk_band = 'low') AS n_low
FROM incidents GROUP BY ALL"""

ZONE_ACCESS_FAULTS_SQL = r"""
WITH g AS (
  SELECT DISTINCT ON (log_id) site_id, user_id, log_timestamp,
         upper(regexp_replace(zone_id, '^\s+|\s+$', '', 'g')) AS zone_id
  FROM holder_swipes WHERE outcome = 'granted' AND user_id IS DISTINCT FROM 'USR-0000'
),
f AS (
  SELECT g.site_id, (g.log_timestamp AT TIME ZONE 'UTC')::DATE AS day, h.user_id IS NULL AS unknown,
         h.user_id IS NOT NULL AND NOT coalesce(list_contains(list_transform(h.authorized_zones,
           lambda z: upper(regexp_replace(z, '^\s+|\s+$', '', 'g'))), g.zone_id), false) AS wrong,
         coalesce(g.log_timestamp < h.valid_from, false) AS early
  FROM g LEFT JOIN badge_holders h ON h.user_id = g.user_id
)
SELECT site_id, day, count(*) AS n_granted, count(*) FILTER (WHERE unknown) AS n_unknown_holder,
       count(*) FILTER (WHERE wrong) AS n_wrong_zone, count(*) FILTER (WHERE early) AS n_before_valid,
       count(*) FILTER (WHERE wrong OR early) AS n_violations
FROM f GROUP BY ALL"""

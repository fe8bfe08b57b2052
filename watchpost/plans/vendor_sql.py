"""Reference SQL (DuckDB dialect) for the vendor upload reports."""

VENDOR_REJECTS_SQL = r"""
WITH v AS (
  SELECT upload_id, kind,
         CASE
           WHEN site IS NULL OR NOT regexp_matches(site, '\S')
             OR zone IS NULL OR NOT regexp_matches(zone, '\S')
             OR ts IS NULL OR NOT regexp_matches(ts, '\S')
             OR kind IS NULL OR NOT regexp_matches(kind, '\S')
             OR conf IS NULL OR NOT regexp_matches(conf, '\S') THEN 'missing_required'
           WHEN NOT regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
             OR TRY_CAST(ts AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
           WHEN NOT regexp_matches(regexp_replace(conf, '^\s+|\s+$', '', 'g'),
                                   '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN 'bad_confidence'
           WHEN coalesce(CASE kind WHEN 'person' THEN 'person_detected'
                                   WHEN 'vehicle' THEN 'vehicle_detected'
                                   WHEN 'motion' THEN 'anomaly' WHEN 'intrusion' THEN 'anomaly'
                                   ELSE kind END, '')
                NOT IN ('person_detected', 'vehicle_detected', 'anomaly')
             THEN 'bad_value_event_type'
           ELSE 'kept' END AS reason
  FROM vendor_camera
),
s AS (
  SELECT upload_id, list(kind ORDER BY kind) FILTER (WHERE rn <= 5) AS samples FROM (
    SELECT upload_id, kind, row_number() OVER (PARTITION BY upload_id ORDER BY kind) AS rn
    FROM (SELECT DISTINCT upload_id, kind FROM v WHERE reason = 'bad_value_event_type'))
  GROUP BY upload_id
)
SELECT v.upload_id, v.reason, count(*)::BIGINT AS n,
       CASE WHEN v.reason = 'bad_value_event_type' THEN any_value(s.samples)
            ELSE []::VARCHAR[] END AS samples
FROM v LEFT JOIN s ON s.upload_id = v.upload_id
GROUP BY v.upload_id, v.reason"""

VENDOR_KIND_VALUES_SQL = """
SELECT kind AS value, count(*)::BIGINT AS n FROM vendor_camera WHERE kind IS NOT NULL
GROUP BY kind"""

BADGE_UPLOAD_STATUSES_SQL = r"""
WITH v AS (
  SELECT *,
         CASE result WHEN 'tailgated' THEN 'tailgate' WHEN 'invalid_credential' THEN 'invalid'
                     WHEN 'fail' THEN 'denied' ELSE result END AS mapped_result,
         CASE reason WHEN 'valid' THEN 'ok' WHEN 'not_found' THEN 'unknown_badge'
                     WHEN 'forced' THEN 'forced_door' ELSE reason END AS mapped_reason,
         CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN TRY_CAST(ts AS TIMESTAMPTZ) END AS t
  FROM vendor_badge
),
s AS (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_matches(site, '\S') AND regexp_matches(zone, '\S')
                        AND regexp_matches(ts, '\S') AND regexp_matches(result, '\S'), false) THEN 'missing_required'
      WHEN t IS NULL THEN 'bad_timestamp'
      WHEN mapped_result NOT IN ('granted', 'denied', 'invalid', 'tailgate') THEN 'bad_value_access_result'
      WHEN coalesce(mapped_reason, '') NOT IN ('ok', 'expired', 'wrong_zone', 'revoked', 'unknown_badge', 'forced_door')
        THEN 'bad_value_reason'
      ELSE 'kept' END AS status
  FROM v
)
SELECT upload_id, record_no, status,
       CASE WHEN status = 'kept' THEN site END AS site_id, CASE WHEN status = 'kept' THEN zone END AS zone_id,
       CASE WHEN status = 'kept' THEN t END AS log_timestamp, CASE WHEN status = 'kept' THEN holder END AS user_id,
       CASE WHEN status = 'kept' THEN mapped_result END AS access_result,
       CASE WHEN status = 'kept' THEN mapped_reason END AS reason
FROM s"""

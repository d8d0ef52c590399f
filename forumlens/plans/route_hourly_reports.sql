-- Distinct valid reports and distinct vehicles per route and hour of recording.
WITH clean AS (
  SELECT DISTINCT * FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0))
SELECT route_id, date_trunc('hour', recorded_at) AS hour, count(*)::BIGINT AS reports,
       count(DISTINCT vehicle_id)::BIGINT AS vehicles
FROM clean GROUP BY route_id, hour

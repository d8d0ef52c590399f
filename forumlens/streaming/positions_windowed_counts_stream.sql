-- Per route and five-minute window (aligned to the hour): counted reports, their vehicles, and late ones.
WITH clean AS (
  SELECT DISTINCT * FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
w AS (
  SELECT *, date_trunc('hour', recorded_at) + to_minutes((minute(recorded_at) // 5 * 5)::BIGINT) AS window_start
  FROM clean),
l AS (SELECT *, received_at > window_start + INTERVAL 15 MINUTE AS late FROM w)
SELECT route_id, window_start, count(*) FILTER (WHERE NOT late)::BIGINT AS reports,
       count(DISTINCT vehicle_id) FILTER (WHERE NOT late)::BIGINT AS vehicles,
       count(*) FILTER (WHERE late)::BIGINT AS late_dropped
FROM l GROUP BY route_id, window_start
HAVING count(*) FILTER (WHERE NOT late) > 0

-- Per run of a vehicle on a trip (reports at most two hours apart): time span, reports, minutes, distance covered.
WITH clean AS (
  SELECT DISTINCT * FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    AND trip_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(recorded_at >= lag(recorded_at) OVER w + INTERVAL 2 HOURS, false)::INT AS starts
  FROM clean WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY recorded_at)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY vehicle_id, trip_id ORDER BY recorded_at) AS run FROM marked)
SELECT vehicle_id, trip_id, min(recorded_at) AS first_report, max(recorded_at) AS last_report,
       count(*)::BIGINT AS reports, max(distance_along_trip) - min(distance_along_trip) AS distance_m,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 60000000.0 AS minutes
FROM runs GROUP BY vehicle_id, trip_id, run

-- Per vehicle, the valid report with the largest recorded_at, then received_at, then report_id.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0))
SELECT vehicle_id, report_id, recorded_at, latitude, longitude, route_id FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, received_at DESC,
                                                              report_id DESC) AS rn
  FROM clean) WHERE rn = 1

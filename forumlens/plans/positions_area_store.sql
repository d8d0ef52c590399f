-- Cleaned reports inside one area and time span.
SELECT * FROM position_reports
WHERE latitude BETWEEN 51.0 AND 51.1 AND longitude BETWEEN 7.0 AND 7.1
  AND recorded_at >= TIMESTAMP '2021-06-01' AND recorded_at < TIMESTAMP '2021-06-15'

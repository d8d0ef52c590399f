-- The cleaned table holds exactly the batch-cleaned rows, repeats kept.
SELECT * FROM position_reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)

-- Reports (repeats kept) with coordinates in range, bounds included, that are not the point (0, 0).
SELECT * FROM position_reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)

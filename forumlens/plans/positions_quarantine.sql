-- Reports cleaning rejects, with the first reason that applies.
SELECT *, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinate'
               WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) THEN 'out_of_range'
               ELSE 'zero_point' END AS reason
FROM position_reports
WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                   AND NOT (latitude = 0 AND longitude = 0), false)

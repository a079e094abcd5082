SELECT * FROM areas
WHERE min_latitude BETWEEN -90 AND 90 AND max_latitude BETWEEN -90 AND 90
    AND min_longitude BETWEEN -180 AND 180 AND max_longitude BETWEEN -180 AND 180
    AND min_latitude < max_latitude AND min_longitude < max_longitude
    AND isfinite(min_latitude + max_latitude + min_longitude + max_longitude)

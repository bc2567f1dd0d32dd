-- Circuit rows with latitude outside [-90, 90] or longitude outside [-180, 180].
SELECT circuitId, lat, lng, src_file FROM circuits
WHERE coalesce(lat < -90 OR lat > 90, false) OR coalesce(lng < -180 OR lng > 180, false)

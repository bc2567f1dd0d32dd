-- Lap rows whose lap differs from its 1-based place (NULL laps first) within file, race and driver.
SELECT raceId, driverId, lap, expected_lap, src_file FROM (
  SELECT raceId, driverId, lap, src_file,
         CAST(row_number() OVER (PARTITION BY src_file, raceId, driverId ORDER BY lap NULLS FIRST) AS INTEGER)
           AS expected_lap
  FROM laptimes)
WHERE lap IS NOT NULL AND lap <> expected_lap

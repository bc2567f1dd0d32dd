-- (race, driver) pairs of lap rows with no race or no driver, with their row count.
WITH pairs AS (SELECT raceId, driverId, count(*) AS lap_rows FROM laptimes GROUP BY raceId, driverId)
SELECT raceId, driverId, 'race' AS missing, lap_rows FROM pairs p
WHERE p.raceId IS NULL OR NOT EXISTS (SELECT 1 FROM race r WHERE r.raceId = p.raceId)
UNION ALL
SELECT raceId, driverId, 'drivers' AS missing, lap_rows FROM pairs p
WHERE p.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = p.driverId)

-- One row per result row and missing parent.
SELECT resultId, raceId, driverId, constructorId, src_file, 'race' AS parent FROM results x
WHERE x.raceId IS NULL OR NOT EXISTS (SELECT 1 FROM race r WHERE r.raceId = x.raceId)
UNION ALL
SELECT resultId, raceId, driverId, constructorId, src_file, 'drivers' FROM results x
WHERE x.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = x.driverId)
UNION ALL
SELECT resultId, raceId, driverId, constructorId, src_file, 'constructor' FROM results x
WHERE x.constructorId IS NULL OR NOT EXISTS (SELECT 1 FROM constructor c WHERE c.constructorId = x.constructorId)

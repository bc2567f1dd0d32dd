-- Current results whose lap count differs from the distinct laps recorded for the race and driver.
WITH cur_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY resultId
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, raceId DESC NULLS LAST, driverId DESC NULLS LAST, constructorId DESC NULLS LAST,
               number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST, positionText DESC NULLS LAST,
               positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST, time DESC NULLS LAST,
               milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST, rank DESC NULLS LAST,
               fastestLapTime DESC NULLS LAST, fastestLapSpeed DESC NULLS LAST, statusId DESC NULLS LAST) AS rn
    FROM results r WHERE resultId IS NOT NULL)
  WHERE rn = 1), cur_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM laptimes l WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1),
counts AS (SELECT raceId, driverId, count(DISTINCT lap) AS n FROM cur_laps GROUP BY raceId, driverId)
SELECT r.resultId, r.raceId, r.driverId, r.laps, coalesce(c.n, 0) AS lap_rows
FROM cur_results r LEFT JOIN counts c ON r.raceId = c.raceId AND r.driverId = c.driverId
WHERE r.raceId IS NOT NULL AND r.driverId IS NOT NULL AND r.laps IS NOT NULL AND r.laps <> coalesce(c.n, 0)

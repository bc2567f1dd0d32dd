-- Running season points per driver, race by race (ordered by date, then raceId).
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
  WHERE rn = 1), cur_race AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY raceId
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, year DESC NULLS LAST, round DESC NULLS LAST, circuitId DESC NULLS LAST,
               name DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM race r WHERE raceId IS NOT NULL)
  WHERE rn = 1),
per_race AS (
  SELECT r.driverId, r.raceId, ra.year, ra.date, ra.round, sum(coalesce(r.points, 0)) AS race_points
  FROM cur_results r JOIN cur_race ra ON r.raceId = ra.raceId
  WHERE ra.year IS NOT NULL AND r.driverId IS NOT NULL
  GROUP BY r.driverId, r.raceId, ra.year, ra.date, ra.round)
SELECT driverId, raceId, year, date, round, race_points,
       sum(race_points) OVER (PARTITION BY driverId, year ORDER BY date NULLS FIRST, raceId
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_race

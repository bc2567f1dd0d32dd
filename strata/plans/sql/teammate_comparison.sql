-- Pairs of team-mates per season and how often each finished and qualified ahead, over current rows.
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
cur_quali AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT q.*, row_number() OVER (
      PARTITION BY qualifyId
      ORDER BY raceId DESC NULLS LAST, driverId DESC NULLS LAST, constructorId DESC NULLS LAST,
               number DESC NULLS LAST, position DESC NULLS LAST, q1 DESC NULLS LAST, q2 DESC NULLS LAST,
               q3 DESC NULLS LAST) AS rn
    FROM qualifying q WHERE qualifyId IS NOT NULL)
  WHERE rn = 1),
best AS (SELECT raceId, driverId, min(position) AS place FROM cur_quali GROUP BY raceId, driverId),
entries AS (
  SELECT ra.year, r.raceId, r.constructorId, r.driverId, min(r.positionOrder) AS finish, min(b.place) AS place
  FROM cur_results r JOIN cur_race ra ON r.raceId = ra.raceId
  LEFT JOIN best b ON b.raceId = r.raceId AND b.driverId = r.driverId
  WHERE ra.year IS NOT NULL AND r.driverId IS NOT NULL AND r.constructorId IS NOT NULL
  GROUP BY ALL)
SELECT a.year, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.finish < b.finish) AS finish_a, count(*) FILTER (WHERE b.finish < a.finish) AS finish_b,
       count(*) FILTER (WHERE a.place < b.place) AS quali_a, count(*) FILTER (WHERE b.place < a.place) AS quali_b
FROM entries a JOIN entries b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.year, a.constructorId, a.driverId, b.driverId

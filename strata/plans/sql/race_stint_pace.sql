-- Laps, mean lap time and drift per lap of each stint between pit stops, over current rows.
WITH cur_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM laptimes l WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1),
cur_stops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY raceId, driverId, stop
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, lap DESC NULLS LAST, time DESC NULLS LAST, duration DESC NULLS LAST,
               milliseconds DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM pitstop p WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
  WHERE rn = 1),
pit_laps AS (SELECT DISTINCT raceId, driverId, lap FROM cur_stops WHERE lap IS NOT NULL),
placed AS (
  SELECT l.raceId, l.driverId, l.lap, CAST(1 + count(p.lap) FILTER (WHERE p.lap < l.lap) AS INTEGER) AS stint,
         CASE WHEN count(*) FILTER (WHERE p.lap = l.lap) = 0 AND any_value(l.milliseconds) BETWEEN 1 AND 300000
              THEN any_value(l.milliseconds) END AS pace
  FROM cur_laps l LEFT JOIN pit_laps p ON p.raceId = l.raceId AND p.driverId = l.driverId
  GROUP BY l.raceId, l.driverId, l.lap)
SELECT raceId, driverId, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(pace) AS pace_laps, avg(pace) AS mean_ms,
       CASE WHEN count(pace) > 1 THEN regr_slope(pace, lap) END AS drift_ms
FROM placed GROUP BY raceId, driverId, stint

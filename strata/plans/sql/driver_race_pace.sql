-- Laps timed, best and mean lap time per race and driver, over current lap rows.
WITH cur_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM laptimes l WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1)
SELECT raceId, driverId, count(milliseconds) AS laps_timed, min(milliseconds) AS best_lap_ms,
       avg(milliseconds) AS mean_lap_ms
FROM cur_laps GROUP BY raceId, driverId

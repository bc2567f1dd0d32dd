-- Fastest timed lap per race over current lap rows; ties to the smallest driverId, then lap.
WITH cur_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM laptimes l WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1),
ranked AS (
  SELECT raceId, milliseconds, driverId, lap,
         row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, driverId NULLS FIRST, lap) AS rn
  FROM cur_laps WHERE milliseconds IS NOT NULL)
SELECT raceId, milliseconds AS fastest_ms, driverId, lap FROM ranked WHERE rn = 1

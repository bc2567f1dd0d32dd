-- Stops, total and fastest stop time and last lap per race and driver, over current stops.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY raceId, driverId, stop
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, lap DESC NULLS LAST, time DESC NULLS LAST, duration DESC NULLS LAST,
               milliseconds DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM pitstop p WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
  WHERE rn = 1)
SELECT raceId, driverId, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, max(lap) AS last_lap
FROM cur GROUP BY raceId, driverId

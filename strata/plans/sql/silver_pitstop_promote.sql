-- Silver pitstop: every file upserted on (raceId, driverId, stop).
-- A delivery (one src_file) passes when no rule counts a violation and it holds
-- no two different rows for one non-NULL key; passing deliveries apply oldest
-- first, so per key the row of the latest passing delivery remains.
WITH rule_counts AS (SELECT src_file, 0 AS v FROM pitstop GROUP BY src_file
),
conflicts AS (
  SELECT src_file, count(*) AS v FROM (
    SELECT src_file, raceId, driverId, stop FROM (SELECT DISTINCT src_file, raceId, driverId, stop, lap, time, duration, milliseconds FROM pitstop WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
    GROUP BY src_file, raceId, driverId, stop HAVING count(*) > 1)
  GROUP BY src_file),
passing AS (
  SELECT src_file FROM (SELECT src_file, v FROM rule_counts UNION ALL SELECT src_file, v FROM conflicts)
  GROUP BY src_file HAVING sum(v) = 0),
bronze AS (
  SELECT raceId, driverId, stop, lap, time, duration, milliseconds, src_file AS input_file_name, CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS date_part
  FROM pitstop WHERE src_file IN (SELECT src_file FROM passing)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY raceId, driverId, stop
                                   ORDER BY date_part DESC NULLS LAST, input_file_name DESC, raceId DESC NULLS LAST, driverId DESC NULLS LAST, stop DESC NULLS LAST, lap DESC NULLS LAST, time DESC NULLS LAST, duration DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM bronze b WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM bronze WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL

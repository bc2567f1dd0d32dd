-- Silver laptimes: deliveries passing sequence, duplicate, duration and position checks.
-- A delivery (one src_file) passes when no rule counts a violation and it holds
-- no two different rows for one non-NULL key; passing deliveries apply oldest
-- first, so per key the row of the latest passing delivery remains.
WITH rule_counts AS (
  SELECT src_file, count(*) FILTER (WHERE lap IS NOT NULL AND lap <> rn) AS v FROM (
    SELECT src_file, lap, row_number() OVER (PARTITION BY src_file, raceId, driverId ORDER BY lap NULLS FIRST) AS rn FROM laptimes)
  GROUP BY src_file
  UNION ALL SELECT src_file, count(*) FILTER (WHERE n > 1) FROM (SELECT src_file, raceId, driverId, lap, count(*) AS n FROM laptimes GROUP BY ALL) GROUP BY src_file
  UNION ALL SELECT src_file, count(*) FILTER (WHERE milliseconds <= 0 OR milliseconds > 300000) FROM laptimes GROUP BY src_file
  UNION ALL SELECT src_file, count(*) FILTER (WHERE position <= 0 OR position > 20) FROM laptimes GROUP BY src_file
),
conflicts AS (
  SELECT src_file, count(*) AS v FROM (
    SELECT src_file, raceId, driverId, lap FROM (SELECT DISTINCT src_file, raceId, driverId, lap, position, time, milliseconds FROM laptimes WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
    GROUP BY src_file, raceId, driverId, lap HAVING count(*) > 1)
  GROUP BY src_file),
passing AS (
  SELECT src_file FROM (SELECT src_file, v FROM rule_counts UNION ALL SELECT src_file, v FROM conflicts)
  GROUP BY src_file HAVING sum(v) = 0),
bronze AS (
  SELECT raceId, driverId, lap, position, time, milliseconds, src_file AS input_file_name, CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS date_part
  FROM laptimes WHERE src_file IN (SELECT src_file FROM passing)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY raceId, driverId, lap
                                   ORDER BY date_part DESC NULLS LAST, input_file_name DESC, raceId DESC NULLS LAST, driverId DESC NULLS LAST, lap DESC NULLS LAST, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM bronze b WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM bronze WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL

-- Current races whose circuit is NULL or missing from circuits.
WITH cur_race AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY raceId
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, year DESC NULLS LAST, round DESC NULLS LAST, circuitId DESC NULLS LAST,
               name DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM race r WHERE raceId IS NOT NULL)
  WHERE rn = 1)
SELECT raceId, circuitId FROM cur_race r
WHERE r.circuitId IS NULL OR NOT EXISTS (SELECT 1 FROM circuits c WHERE c.circuitId = r.circuitId)

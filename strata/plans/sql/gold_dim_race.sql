-- Race dimension with the null token made NULL in name and time.
WITH s_race AS (
WITH rule_counts AS (SELECT src_file, 0 AS v FROM race GROUP BY src_file
),
conflicts AS (
  SELECT src_file, count(*) AS v FROM (
    SELECT src_file, raceId FROM (SELECT DISTINCT src_file, raceId, year, round, circuitId, name, date, time, url FROM race WHERE raceId IS NOT NULL)
    GROUP BY src_file, raceId HAVING count(*) > 1)
  GROUP BY src_file),
passing AS (
  SELECT src_file FROM (SELECT src_file, v FROM rule_counts UNION ALL SELECT src_file, v FROM conflicts)
  GROUP BY src_file HAVING sum(v) = 0),
bronze AS (
  SELECT raceId, year, round, circuitId, name, date, time, url, src_file AS input_file_name, CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS date_part
  FROM race WHERE src_file IN (SELECT src_file FROM passing)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY raceId
                                   ORDER BY date_part DESC NULLS LAST, input_file_name DESC, raceId DESC NULLS LAST, year DESC NULLS LAST, round DESC NULLS LAST, circuitId DESC NULLS LAST, name DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM bronze b WHERE raceId IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM bronze WHERE raceId IS NULL
)
SELECT raceId, round, circuitId, nullif(name, chr(92) || 'N') AS name, nullif(time, chr(92) || 'N') AS time
FROM s_race

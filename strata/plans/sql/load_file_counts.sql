-- Rows and row-count-rule file count per table and drop date.
WITH files AS (
  SELECT t AS table_name, rows,
         CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE)
           AS date_part
  FROM (
    SELECT 'circuits' AS t, src_file, count(*) AS rows FROM circuits GROUP BY src_file UNION ALL
    SELECT 'drivers', src_file, count(*) FROM drivers GROUP BY src_file UNION ALL
    SELECT 'race', src_file, count(*) FROM race GROUP BY src_file UNION ALL
    SELECT 'constructor', src_file, count(*) FROM constructor GROUP BY src_file UNION ALL
    SELECT 'results', src_file, count(*) FROM results GROUP BY src_file UNION ALL
    SELECT 'laptimes', src_file, count(*) FROM laptimes GROUP BY src_file UNION ALL
    SELECT 'pitstop', src_file, count(*) FROM pitstop GROUP BY src_file)),
per_date AS (
  SELECT table_name, date_part, CAST(sum(rows) AS BIGINT) AS rows FROM files
  WHERE date_part IS NOT NULL GROUP BY table_name, date_part)
SELECT table_name, date_part, rows,
       CAST(CASE WHEN rows <= 100000 THEN 1 WHEN rows <= 1000000 THEN 3 WHEN rows <= 10000000 THEN 5
                 ELSE ceil(rows / 2000000) END AS INTEGER) AS files
FROM per_date

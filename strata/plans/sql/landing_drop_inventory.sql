-- Every landing file with its name date, row count and whether it is of the newest date.
WITH files AS (
  SELECT t AS table_name, src_file, rows,
         CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE)
           AS drop_date
  FROM (
    SELECT 'circuits' AS t, src_file, count(*) AS rows FROM circuits GROUP BY src_file UNION ALL
    SELECT 'drivers', src_file, count(*) FROM drivers GROUP BY src_file UNION ALL
    SELECT 'race', src_file, count(*) FROM race GROUP BY src_file UNION ALL
    SELECT 'constructor', src_file, count(*) FROM constructor GROUP BY src_file UNION ALL
    SELECT 'results', src_file, count(*) FROM results GROUP BY src_file UNION ALL
    SELECT 'laptimes', src_file, count(*) FROM laptimes GROUP BY src_file UNION ALL
    SELECT 'pitstop', src_file, count(*) FROM pitstop GROUP BY src_file))
SELECT table_name, src_file, drop_date, rows,
       CASE WHEN drop_date IS NOT NULL THEN drop_date = max(drop_date) OVER (PARTITION BY table_name) END AS is_newest
FROM files

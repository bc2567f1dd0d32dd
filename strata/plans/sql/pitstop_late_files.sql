-- Pit-stop files that landed after a file with a later name date had landed.
WITH files AS (
  SELECT src_file,
         CAST(try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS drop_date,
         min(landed_at) AS landed_at
  FROM pitstop GROUP BY src_file),
f AS (SELECT * FROM files WHERE landed_at IS NOT NULL AND drop_date IS NOT NULL)
SELECT a.src_file, a.drop_date, a.landed_at, max(b.drop_date) AS newer_date
FROM f a JOIN f b ON b.landed_at < a.landed_at
GROUP BY a.src_file, a.drop_date, a.landed_at
HAVING max(b.drop_date) > a.drop_date

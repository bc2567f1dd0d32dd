-- Violations of each of the thirteen rules for every delivery of circuits, laptimes and results.
WITH r AS (
  SELECT 'circuits' AS table_name, src_file, 'required_nulls' AS rule,
         count(*) FILTER (WHERE circuitId IS NULL) + count(*) FILTER (WHERE name IS NULL)
         + count(*) FILTER (WHERE location IS NULL) + count(*) FILTER (WHERE country IS NULL) AS violations
  FROM circuits GROUP BY src_file
  UNION ALL SELECT 'circuits', src_file, 'coordinates',
         count(*) FILTER (WHERE coalesce(lat < -90 OR lat > 90, false) OR coalesce(lng < -180 OR lng > 180, false))
  FROM circuits GROUP BY src_file
  UNION ALL SELECT 'circuits', src_file, 'unique_key', count(*) FILTER (WHERE n > 1)
  FROM (SELECT src_file, circuitId, count(*) AS n FROM circuits GROUP BY src_file, circuitId) GROUP BY src_file
  UNION ALL SELECT 'laptimes', src_file, 'sequence', count(*) FILTER (WHERE lap IS NOT NULL AND lap <> rn)
  FROM (SELECT src_file, lap, row_number() OVER (PARTITION BY src_file, raceId, driverId ORDER BY lap NULLS FIRST) AS rn
        FROM laptimes) GROUP BY src_file
  UNION ALL SELECT 'laptimes', src_file, 'duplicates', count(*) FILTER (WHERE n > 1)
  FROM (SELECT src_file, raceId, driverId, lap, count(*) AS n FROM laptimes GROUP BY ALL) GROUP BY src_file
  UNION ALL SELECT 'laptimes', src_file, 'duration', count(*) FILTER (WHERE milliseconds <= 0 OR milliseconds > 300000)
  FROM laptimes GROUP BY src_file
  UNION ALL SELECT 'laptimes', src_file, 'position', count(*) FILTER (WHERE position < 1 OR position > 20)
  FROM laptimes GROUP BY src_file
  UNION ALL SELECT 'results', src_file, 'fk_race',
         count(*) FILTER (WHERE x.raceId IS NULL OR NOT EXISTS (SELECT 1 FROM race p WHERE p.raceId = x.raceId))
  FROM results x GROUP BY src_file
  UNION ALL SELECT 'results', src_file, 'fk_drivers',
         count(*) FILTER (WHERE x.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driverId = x.driverId))
  FROM results x GROUP BY src_file
  UNION ALL SELECT 'results', src_file, 'fk_constructor',
         count(*) FILTER (WHERE x.constructorId IS NULL
                          OR NOT EXISTS (SELECT 1 FROM constructor p WHERE p.constructorId = x.constructorId))
  FROM results x GROUP BY src_file
  UNION ALL SELECT 'results', src_file, 'points', count(*) FILTER (WHERE points < 0 OR points > 26)
  FROM results GROUP BY src_file
  UNION ALL SELECT 'results', src_file, 'position_agreement', count(*) FILTER (WHERE position <> positionOrder)
  FROM results GROUP BY src_file
  UNION ALL SELECT 'results', src_file, 'grid', count(*) FILTER (WHERE grid < 0) FROM results GROUP BY src_file)
SELECT table_name, src_file, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r

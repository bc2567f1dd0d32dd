-- Intended keys held by two or more rows within one delivery, for every table.
SELECT 'circuits' AS table_name, src_file, coalesce(CAST(circuitId AS VARCHAR), 'NULL') AS key_text,
       count(*) AS row_count FROM circuits GROUP BY src_file, circuitId HAVING count(*) > 1
UNION ALL
SELECT 'drivers', src_file, coalesce(CAST(driverId AS VARCHAR), 'NULL'), count(*)
FROM drivers GROUP BY src_file, driverId HAVING count(*) > 1
UNION ALL
SELECT 'race', src_file, coalesce(CAST(raceId AS VARCHAR), 'NULL'), count(*)
FROM race GROUP BY src_file, raceId HAVING count(*) > 1
UNION ALL
SELECT 'constructor', src_file, coalesce(CAST(constructorId AS VARCHAR), 'NULL'), count(*)
FROM constructor GROUP BY src_file, constructorId HAVING count(*) > 1
UNION ALL
SELECT 'results', src_file, coalesce(CAST(resultId AS VARCHAR), 'NULL'), count(*)
FROM results GROUP BY src_file, resultId HAVING count(*) > 1
UNION ALL
SELECT 'qualifying', CAST(NULL AS VARCHAR), coalesce(CAST(qualifyId AS VARCHAR), 'NULL'), count(*)
FROM qualifying GROUP BY qualifyId HAVING count(*) > 1
UNION ALL
SELECT 'laptimes', src_file,
       coalesce(CAST(raceId AS VARCHAR), 'NULL') || ',' || coalesce(CAST(driverId AS VARCHAR), 'NULL') || ','
       || coalesce(CAST(lap AS VARCHAR), 'NULL'), count(*)
FROM laptimes GROUP BY src_file, raceId, driverId, lap HAVING count(*) > 1
UNION ALL
SELECT 'pitstop', src_file,
       coalesce(CAST(raceId AS VARCHAR), 'NULL') || ',' || coalesce(CAST(driverId AS VARCHAR), 'NULL') || ','
       || coalesce(CAST(stop AS VARCHAR), 'NULL'), count(*)
FROM pitstop GROUP BY src_file, raceId, driverId, stop HAVING count(*) > 1

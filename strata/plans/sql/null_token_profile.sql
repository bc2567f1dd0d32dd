-- Cells holding exactly the two characters backslash-N, and NULL cells, per text column.
SELECT 'circuits' AS table_name, 'circuitRef' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "circuitRef" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "circuitRef" IS NULL) AS null_cells
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "name" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "name" IS NULL) AS null_cells
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'location' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "location" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "location" IS NULL) AS null_cells
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'country' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "country" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "country" IS NULL) AS null_cells
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'alt' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "alt" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "alt" IS NULL) AS null_cells
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "url" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "url" IS NULL) AS null_cells
FROM circuits
UNION ALL
SELECT 'drivers' AS table_name, 'driverRef' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "driverRef" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "driverRef" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'number' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "number" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "number" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "code" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "code" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'forename' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "forename" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "forename" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'surname' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "surname" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "surname" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'nationality' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "nationality" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "nationality" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "url" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "url" IS NULL) AS null_cells
FROM drivers
UNION ALL
SELECT 'race' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "name" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "name" IS NULL) AS null_cells
FROM race
UNION ALL
SELECT 'race' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "time" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "time" IS NULL) AS null_cells
FROM race
UNION ALL
SELECT 'race' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "url" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "url" IS NULL) AS null_cells
FROM race
UNION ALL
SELECT 'constructor' AS table_name, 'constructorRef' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "constructorRef" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "constructorRef" IS NULL) AS null_cells
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "name" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "name" IS NULL) AS null_cells
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'nationality' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "nationality" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "nationality" IS NULL) AS null_cells
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "url" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "url" IS NULL) AS null_cells
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'sheet' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "sheet" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "sheet" IS NULL) AS null_cells
FROM constructor
UNION ALL
SELECT 'results' AS table_name, 'positionText' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "positionText" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "positionText" IS NULL) AS null_cells
FROM results
UNION ALL
SELECT 'results' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "time" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "time" IS NULL) AS null_cells
FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapTime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "fastestLapTime" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "fastestLapTime" IS NULL) AS null_cells
FROM results
UNION ALL
SELECT 'qualifying' AS table_name, 'q1' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "q1" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "q1" IS NULL) AS null_cells
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q2' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "q2" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "q2" IS NULL) AS null_cells
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q3' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "q3" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "q3" IS NULL) AS null_cells
FROM qualifying
UNION ALL
SELECT 'laptimes' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "time" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "time" IS NULL) AS null_cells
FROM laptimes
UNION ALL
SELECT 'pitstop' AS table_name, 'duration' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "duration" = chr(92) || 'N') AS token_cells,
       count(*) FILTER (WHERE "duration" IS NULL) AS null_cells
FROM pitstop

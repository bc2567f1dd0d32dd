-- Null and distinct counts of every column of every source; a key candidate has no NULL
-- and a different value on every row.
SELECT *, nulls = 0 AND distinct_values = rows AS is_candidate FROM (
SELECT 'circuits' AS table_name, 'circuitId' AS column_name, count(*) AS rows,
       count(*) - count("circuitId") AS nulls, count(DISTINCT "circuitId") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'circuitRef' AS column_name, count(*) AS rows,
       count(*) - count("circuitRef") AS nulls, count(DISTINCT "circuitRef") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) - count("name") AS nulls, count(DISTINCT "name") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'location' AS column_name, count(*) AS rows,
       count(*) - count("location") AS nulls, count(DISTINCT "location") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'country' AS column_name, count(*) AS rows,
       count(*) - count("country") AS nulls, count(DISTINCT "country") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lat' AS column_name, count(*) AS rows,
       count(*) - count("lat") AS nulls, count(DISTINCT "lat") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lng' AS column_name, count(*) AS rows,
       count(*) - count("lng") AS nulls, count(DISTINCT "lng") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'alt' AS column_name, count(*) AS rows,
       count(*) - count("alt") AS nulls, count(DISTINCT "alt") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values
FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM circuits
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS column_name, count(*) AS rows,
       count(*) - count("driverId") AS nulls, count(DISTINCT "driverId") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'driverRef' AS column_name, count(*) AS rows,
       count(*) - count("driverRef") AS nulls, count(DISTINCT "driverRef") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'number' AS column_name, count(*) AS rows,
       count(*) - count("number") AS nulls, count(DISTINCT "number") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'code' AS column_name, count(*) AS rows,
       count(*) - count("code") AS nulls, count(DISTINCT "code") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'forename' AS column_name, count(*) AS rows,
       count(*) - count("forename") AS nulls, count(DISTINCT "forename") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'surname' AS column_name, count(*) AS rows,
       count(*) - count("surname") AS nulls, count(DISTINCT "surname") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'dob' AS column_name, count(*) AS rows,
       count(*) - count("dob") AS nulls, count(DISTINCT "dob") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'nationality' AS column_name, count(*) AS rows,
       count(*) - count("nationality") AS nulls, count(DISTINCT "nationality") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values
FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM drivers
UNION ALL
SELECT 'race' AS table_name, 'raceId' AS column_name, count(*) AS rows,
       count(*) - count("raceId") AS nulls, count(DISTINCT "raceId") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'year' AS column_name, count(*) AS rows,
       count(*) - count("year") AS nulls, count(DISTINCT "year") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'round' AS column_name, count(*) AS rows,
       count(*) - count("round") AS nulls, count(DISTINCT "round") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'circuitId' AS column_name, count(*) AS rows,
       count(*) - count("circuitId") AS nulls, count(DISTINCT "circuitId") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) - count("name") AS nulls, count(DISTINCT "name") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'date' AS column_name, count(*) AS rows,
       count(*) - count("date") AS nulls, count(DISTINCT "date") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) - count("time") AS nulls, count(DISTINCT "time") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values
FROM race
UNION ALL
SELECT 'race' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM race
UNION ALL
SELECT 'constructor' AS table_name, 'constructorId' AS column_name, count(*) AS rows,
       count(*) - count("constructorId") AS nulls, count(DISTINCT "constructorId") AS distinct_values
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'constructorRef' AS column_name, count(*) AS rows,
       count(*) - count("constructorRef") AS nulls, count(DISTINCT "constructorRef") AS distinct_values
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) - count("name") AS nulls, count(DISTINCT "name") AS distinct_values
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'nationality' AS column_name, count(*) AS rows,
       count(*) - count("nationality") AS nulls, count(DISTINCT "nationality") AS distinct_values
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM constructor
UNION ALL
SELECT 'constructor' AS table_name, 'sheet' AS column_name, count(*) AS rows,
       count(*) - count("sheet") AS nulls, count(DISTINCT "sheet") AS distinct_values
FROM constructor
UNION ALL
SELECT 'results' AS table_name, 'resultId' AS column_name, count(*) AS rows,
       count(*) - count("resultId") AS nulls, count(DISTINCT "resultId") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'raceId' AS column_name, count(*) AS rows,
       count(*) - count("raceId") AS nulls, count(DISTINCT "raceId") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, count(*) AS rows,
       count(*) - count("driverId") AS nulls, count(DISTINCT "driverId") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, count(*) AS rows,
       count(*) - count("constructorId") AS nulls, count(DISTINCT "constructorId") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'number' AS column_name, count(*) AS rows,
       count(*) - count("number") AS nulls, count(DISTINCT "number") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'grid' AS column_name, count(*) AS rows,
       count(*) - count("grid") AS nulls, count(DISTINCT "grid") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'position' AS column_name, count(*) AS rows,
       count(*) - count("position") AS nulls, count(DISTINCT "position") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionText' AS column_name, count(*) AS rows,
       count(*) - count("positionText") AS nulls, count(DISTINCT "positionText") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionOrder' AS column_name, count(*) AS rows,
       count(*) - count("positionOrder") AS nulls, count(DISTINCT "positionOrder") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'points' AS column_name, count(*) AS rows,
       count(*) - count("points") AS nulls, count(DISTINCT "points") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'laps' AS column_name, count(*) AS rows,
       count(*) - count("laps") AS nulls, count(DISTINCT "laps") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) - count("time") AS nulls, count(DISTINCT "time") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'milliseconds' AS column_name, count(*) AS rows,
       count(*) - count("milliseconds") AS nulls, count(DISTINCT "milliseconds") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLap' AS column_name, count(*) AS rows,
       count(*) - count("fastestLap") AS nulls, count(DISTINCT "fastestLap") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'rank' AS column_name, count(*) AS rows,
       count(*) - count("rank") AS nulls, count(DISTINCT "rank") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapTime' AS column_name, count(*) AS rows,
       count(*) - count("fastestLapTime") AS nulls, count(DISTINCT "fastestLapTime") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapSpeed' AS column_name, count(*) AS rows,
       count(*) - count("fastestLapSpeed") AS nulls, count(DISTINCT "fastestLapSpeed") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'statusId' AS column_name, count(*) AS rows,
       count(*) - count("statusId") AS nulls, count(DISTINCT "statusId") AS distinct_values
FROM results
UNION ALL
SELECT 'results' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM results
UNION ALL
SELECT 'qualifying' AS table_name, 'qualifyId' AS column_name, count(*) AS rows,
       count(*) - count("qualifyId") AS nulls, count(DISTINCT "qualifyId") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, count(*) AS rows,
       count(*) - count("raceId") AS nulls, count(DISTINCT "raceId") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, count(*) AS rows,
       count(*) - count("driverId") AS nulls, count(DISTINCT "driverId") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, count(*) AS rows,
       count(*) - count("constructorId") AS nulls, count(DISTINCT "constructorId") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'number' AS column_name, count(*) AS rows,
       count(*) - count("number") AS nulls, count(DISTINCT "number") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'position' AS column_name, count(*) AS rows,
       count(*) - count("position") AS nulls, count(DISTINCT "position") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q1' AS column_name, count(*) AS rows,
       count(*) - count("q1") AS nulls, count(DISTINCT "q1") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q2' AS column_name, count(*) AS rows,
       count(*) - count("q2") AS nulls, count(DISTINCT "q2") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q3' AS column_name, count(*) AS rows,
       count(*) - count("q3") AS nulls, count(DISTINCT "q3") AS distinct_values
FROM qualifying
UNION ALL
SELECT 'laptimes' AS table_name, 'raceId' AS column_name, count(*) AS rows,
       count(*) - count("raceId") AS nulls, count(DISTINCT "raceId") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'laptimes' AS table_name, 'driverId' AS column_name, count(*) AS rows,
       count(*) - count("driverId") AS nulls, count(DISTINCT "driverId") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'laptimes' AS table_name, 'lap' AS column_name, count(*) AS rows,
       count(*) - count("lap") AS nulls, count(DISTINCT "lap") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'laptimes' AS table_name, 'position' AS column_name, count(*) AS rows,
       count(*) - count("position") AS nulls, count(DISTINCT "position") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'laptimes' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) - count("time") AS nulls, count(DISTINCT "time") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'laptimes' AS table_name, 'milliseconds' AS column_name, count(*) AS rows,
       count(*) - count("milliseconds") AS nulls, count(DISTINCT "milliseconds") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'laptimes' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM laptimes
UNION ALL
SELECT 'pitstop' AS table_name, 'raceId' AS column_name, count(*) AS rows,
       count(*) - count("raceId") AS nulls, count(DISTINCT "raceId") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'driverId' AS column_name, count(*) AS rows,
       count(*) - count("driverId") AS nulls, count(DISTINCT "driverId") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'stop' AS column_name, count(*) AS rows,
       count(*) - count("stop") AS nulls, count(DISTINCT "stop") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'lap' AS column_name, count(*) AS rows,
       count(*) - count("lap") AS nulls, count(DISTINCT "lap") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'time' AS column_name, count(*) AS rows,
       count(*) - count("time") AS nulls, count(DISTINCT "time") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'duration' AS column_name, count(*) AS rows,
       count(*) - count("duration") AS nulls, count(DISTINCT "duration") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'milliseconds' AS column_name, count(*) AS rows,
       count(*) - count("milliseconds") AS nulls, count(DISTINCT "milliseconds") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'src_file' AS column_name, count(*) AS rows,
       count(*) - count("src_file") AS nulls, count(DISTINCT "src_file") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'pitstop' AS table_name, 'landed_at' AS column_name, count(*) AS rows,
       count(*) - count("landed_at") AS nulls, count(DISTINCT "landed_at") AS distinct_values
FROM pitstop
UNION ALL
SELECT 'team_responses' AS table_name, 'fetched_at' AS column_name, count(*) AS rows,
       count(*) - count("fetched_at") AS nulls, count(DISTINCT "fetched_at") AS distinct_values
FROM team_responses
UNION ALL
SELECT 'team_responses' AS table_name, 'url' AS column_name, count(*) AS rows,
       count(*) - count("url") AS nulls, count(DISTINCT "url") AS distinct_values
FROM team_responses
UNION ALL
SELECT 'team_responses' AS table_name, 'body' AS column_name, count(*) AS rows,
       count(*) - count("body") AS nulls, count(DISTINCT "body") AS distinct_values
FROM team_responses)

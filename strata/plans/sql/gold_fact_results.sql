-- Results fact: total points and wins per race, driver, circuit and date over silver tables.
WITH s_results AS (
WITH rule_counts AS (
  SELECT src_file, count(*) FILTER (WHERE x.raceId IS NULL OR NOT EXISTS (SELECT 1 FROM race r WHERE r.raceId = x.raceId))
    + count(*) FILTER (WHERE x.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = x.driverId))
    + count(*) FILTER (WHERE x.constructorId IS NULL OR NOT EXISTS (SELECT 1 FROM constructor c WHERE c.constructorId = x.constructorId))
    + count(*) FILTER (WHERE points < 0 OR points > 26) + count(*) FILTER (WHERE position <> positionOrder)
    + count(*) FILTER (WHERE grid < 0) AS v
  FROM results x GROUP BY src_file
),
conflicts AS (
  SELECT src_file, count(*) AS v FROM (
    SELECT src_file, resultId FROM (SELECT DISTINCT src_file, resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId FROM results WHERE resultId IS NOT NULL)
    GROUP BY src_file, resultId HAVING count(*) > 1)
  GROUP BY src_file),
passing AS (
  SELECT src_file FROM (SELECT src_file, v FROM rule_counts UNION ALL SELECT src_file, v FROM conflicts)
  GROUP BY src_file HAVING sum(v) = 0),
bronze AS (
  SELECT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId, src_file AS input_file_name, CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS date_part
  FROM results WHERE src_file IN (SELECT src_file FROM passing)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY resultId
                                   ORDER BY date_part DESC NULLS LAST, input_file_name DESC, resultId DESC NULLS LAST, raceId DESC NULLS LAST, driverId DESC NULLS LAST, constructorId DESC NULLS LAST, number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST, positionText DESC NULLS LAST, positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST, rank DESC NULLS LAST, fastestLapTime DESC NULLS LAST, fastestLapSpeed DESC NULLS LAST, statusId DESC NULLS LAST) AS rn
    FROM bronze b WHERE resultId IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM bronze WHERE resultId IS NULL
),
s_race AS (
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
),
s_drivers AS (
WITH rule_counts AS (SELECT src_file, 0 AS v FROM drivers GROUP BY src_file
),
conflicts AS (
  SELECT src_file, count(*) AS v FROM (
    SELECT src_file, driverId FROM (SELECT DISTINCT src_file, driverId, driverRef, number, code, forename, surname, dob, nationality, url FROM drivers WHERE driverId IS NOT NULL)
    GROUP BY src_file, driverId HAVING count(*) > 1)
  GROUP BY src_file),
passing AS (
  SELECT src_file FROM (SELECT src_file, v FROM rule_counts UNION ALL SELECT src_file, v FROM conflicts)
  GROUP BY src_file HAVING sum(v) = 0),
bronze AS (
  SELECT driverId, driverRef, number, code, forename, surname, dob, nationality, url, src_file AS input_file_name, CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS date_part
  FROM drivers WHERE src_file IN (SELECT src_file FROM passing)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY driverId
                                   ORDER BY date_part DESC NULLS LAST, input_file_name DESC, driverId DESC NULLS LAST, driverRef DESC NULLS LAST, number DESC NULLS LAST, code DESC NULLS LAST, forename DESC NULLS LAST, surname DESC NULLS LAST, dob DESC NULLS LAST, nationality DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM bronze b WHERE driverId IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM bronze WHERE driverId IS NULL
)
SELECT r.raceId, r.driverId, ra.circuitId, ra.date, sum(r.points) AS total_points,
       count(*) FILTER (WHERE r.position = 1) AS total_wins
FROM s_results r JOIN s_race ra ON r.raceId = ra.raceId JOIN s_drivers d ON r.driverId = d.driverId
GROUP BY r.raceId, r.driverId, ra.circuitId, ra.date

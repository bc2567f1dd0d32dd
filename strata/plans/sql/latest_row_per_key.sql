-- Current results: per resultId the row of the file with the latest name date,
-- then the greatest file name, then the greatest row column by column.
SELECT * EXCLUDE (rn) FROM (
  SELECT r.*, row_number() OVER (
    PARTITION BY resultId
    ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
             src_file DESC, raceId DESC NULLS LAST, driverId DESC NULLS LAST, constructorId DESC NULLS LAST,
             number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST, positionText DESC NULLS LAST,
             positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST, time DESC NULLS LAST,
             milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST, rank DESC NULLS LAST,
             fastestLapTime DESC NULLS LAST, fastestLapSpeed DESC NULLS LAST, statusId DESC NULLS LAST) AS rn
  FROM results r WHERE resultId IS NOT NULL)
WHERE rn = 1

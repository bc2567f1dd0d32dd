-- Lap rows whose M:SS.mmm time text disagrees with their milliseconds.
SELECT * FROM (
  SELECT raceId, driverId, lap, time, milliseconds,
    CASE WHEN regexp_full_match(time, '\d+:\d{2}\.\d{3}') THEN
      CAST(split_part(time, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS BIGINT) * 1000
      + CAST(substr(split_part(time, ':', 2), 4, 3) AS BIGINT) END AS parsed_ms,
    src_file
  FROM laptimes)
WHERE parsed_ms IS NOT NULL AND milliseconds IS NOT NULL AND parsed_ms <> milliseconds

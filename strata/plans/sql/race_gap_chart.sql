-- Elapsed time, place by it and gap to the leader after each lap, over current lap rows.
WITH cur_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
    FROM laptimes l WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1),
elapsed AS (
  SELECT l.raceId, l.driverId, l.lap,
         CASE WHEN l.lap >= 1 AND count(b.milliseconds) = l.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed_ms
  FROM cur_laps l LEFT JOIN cur_laps b
    ON b.raceId = l.raceId AND b.driverId = l.driverId AND b.lap BETWEEN 1 AND l.lap
  GROUP BY l.raceId, l.driverId, l.lap),
leader AS (SELECT raceId, lap, min(elapsed_ms) AS least FROM elapsed GROUP BY raceId, lap)
SELECT e.raceId, e.driverId, e.lap, e.elapsed_ms,
       CASE WHEN e.elapsed_ms IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY e.raceId, e.lap ORDER BY e.elapsed_ms NULLS LAST) AS INTEGER) END AS timed_position,
       e.elapsed_ms - leader.least AS gap_ms
FROM elapsed e JOIN leader ON e.raceId = leader.raceId AND e.lap = leader.lap

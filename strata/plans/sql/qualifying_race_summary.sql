-- Pole sitter, fastest session time over q1-q3 and its holder, and entrants per race.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT q.*, row_number() OVER (
      PARTITION BY qualifyId
      ORDER BY raceId DESC NULLS LAST, driverId DESC NULLS LAST, constructorId DESC NULLS LAST,
               number DESC NULLS LAST, position DESC NULLS LAST, q1 DESC NULLS LAST, q2 DESC NULLS LAST,
               q3 DESC NULLS LAST) AS rn
    FROM qualifying q WHERE qualifyId IS NOT NULL)
  WHERE rn = 1),
parsed AS (
  SELECT raceId, driverId, position,
    least(
      CASE WHEN regexp_full_match(trim(q1), '\d+:\d{2}\.\d{3}') THEN
        CAST(split_part(trim(q1), ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(trim(q1), ':', 2), 1, 2) AS BIGINT) * 1000
        + CAST(substr(split_part(trim(q1), ':', 2), 4, 3) AS BIGINT) END,
      CASE WHEN regexp_full_match(trim(q2), '\d+:\d{2}\.\d{3}') THEN
        CAST(split_part(trim(q2), ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(trim(q2), ':', 2), 1, 2) AS BIGINT) * 1000
        + CAST(substr(split_part(trim(q2), ':', 2), 4, 3) AS BIGINT) END,
      CASE WHEN regexp_full_match(trim(q3), '\d+:\d{2}\.\d{3}') THEN
        CAST(split_part(trim(q3), ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(trim(q3), ':', 2), 1, 2) AS BIGINT) * 1000
        + CAST(substr(split_part(trim(q3), ':', 2), 4, 3) AS BIGINT) END) AS best
  FROM cur),
per_race AS (
  SELECT raceId, min(driverId) FILTER (WHERE position = 1) AS pole_driverId,
         CAST(min(best) AS INTEGER) AS best_ms, count(*) AS entrants
  FROM parsed GROUP BY raceId)
SELECT p.raceId, p.pole_driverId, p.best_ms,
       (SELECT min(x.driverId) FROM parsed x WHERE x.raceId IS NOT DISTINCT FROM p.raceId AND x.best = p.best_ms)
         AS best_driverId,
       p.entrants
FROM per_race p

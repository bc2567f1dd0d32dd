-- Races with a lower round than some earlier-dated race of the same year.
WITH cur_race AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY raceId
      ORDER BY try_strptime(regexp_extract(src_file, '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') DESC NULLS LAST,
               src_file DESC, year DESC NULLS LAST, round DESC NULLS LAST, circuitId DESC NULLS LAST,
               name DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM race r WHERE raceId IS NOT NULL)
  WHERE rn = 1),
r AS (SELECT raceId, year, date, round FROM cur_race WHERE year IS NOT NULL AND date IS NOT NULL AND round IS NOT NULL)
SELECT a.raceId, a.year, a.date, a.round, max(b.round) AS max_earlier_round
FROM r a JOIN r b ON a.year = b.year AND b.date < a.date AND b.round > a.round
GROUP BY a.raceId, a.year, a.date, a.round

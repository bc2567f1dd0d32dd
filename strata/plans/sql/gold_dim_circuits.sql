-- Circuit dimension: six columns with the null token made NULL in every text.
WITH s_circuits AS (
WITH rule_counts AS (
  SELECT src_file, count(*) FILTER (WHERE circuitId IS NULL) + count(*) FILTER (WHERE name IS NULL)
         + count(*) FILTER (WHERE location IS NULL) + count(*) FILTER (WHERE country IS NULL) AS v FROM circuits GROUP BY src_file
  UNION ALL SELECT src_file, count(*) FILTER (WHERE coalesce(lat < -90 OR lat > 90, false) OR coalesce(lng < -180 OR lng > 180, false))
  FROM circuits GROUP BY src_file
  UNION ALL SELECT src_file, count(*) FILTER (WHERE n > 1) FROM (SELECT src_file, circuitId, count(*) AS n FROM circuits GROUP BY src_file, circuitId) GROUP BY src_file
),
conflicts AS (
  SELECT src_file, count(*) AS v FROM (
    SELECT src_file, circuitId FROM (SELECT DISTINCT src_file, circuitId, circuitRef, name, location, country, lat, lng, alt, url FROM circuits WHERE circuitId IS NOT NULL)
    GROUP BY src_file, circuitId HAVING count(*) > 1)
  GROUP BY src_file),
passing AS (
  SELECT src_file FROM (SELECT src_file, v FROM rule_counts UNION ALL SELECT src_file, v FROM conflicts)
  GROUP BY src_file HAVING sum(v) = 0),
bronze AS (
  SELECT circuitId, circuitRef, name, location, country, lat, lng, alt, url, src_file AS input_file_name, CAST(try_strptime(regexp_extract(replace(src_file, '-', '_'), '(\d+)_(\d+)_(\d+)', 0), '%Y_%m_%d') AS DATE) AS date_part
  FROM circuits WHERE src_file IN (SELECT src_file FROM passing)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY circuitId
                                   ORDER BY date_part DESC NULLS LAST, input_file_name DESC, circuitId DESC NULLS LAST, circuitRef DESC NULLS LAST, name DESC NULLS LAST, location DESC NULLS LAST, country DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, alt DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM bronze b WHERE circuitId IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM bronze WHERE circuitId IS NULL
)
SELECT circuitId, nullif(circuitRef, chr(92) || 'N') AS circuitRef, nullif(name, chr(92) || 'N') AS name,
       nullif(location, chr(92) || 'N') AS location, nullif(country, chr(92) || 'N') AS country,
       nullif(alt, chr(92) || 'N') AS alt
FROM s_circuits

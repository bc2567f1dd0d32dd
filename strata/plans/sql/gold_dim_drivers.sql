-- Driver dimension: full name, integer car number, NULL for the null token in number and code.
WITH s_drivers AS (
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
SELECT driverId, driverRef, TRY_CAST(nullif(number, chr(92) || 'N') AS INTEGER) AS number,
       nullif(code, chr(92) || 'N') AS code, dob, nationality, forename || ' ' || surname AS full_name
FROM s_drivers

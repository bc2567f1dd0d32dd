-- NULL cells per required circuits column, per delivery.
SELECT src_file,
       count(*) FILTER (WHERE circuitId IS NULL) AS circuitId_nulls,
       count(*) FILTER (WHERE name IS NULL) AS name_nulls,
       count(*) FILTER (WHERE location IS NULL) AS location_nulls,
       count(*) FILTER (WHERE country IS NULL) AS country_nulls
FROM circuits GROUP BY src_file

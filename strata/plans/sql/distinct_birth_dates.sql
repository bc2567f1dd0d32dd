-- Distinct driver birth dates.
SELECT DISTINCT dob FROM drivers

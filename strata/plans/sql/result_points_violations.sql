-- Result rows with negative points or more than 26.
SELECT resultId, raceId, driverId, points, src_file FROM results WHERE points < 0 OR points > 26

-- Result rows with a negative grid slot.
SELECT resultId, raceId, driverId, grid, src_file FROM results WHERE grid < 0

-- Lap rows timed at zero, negative or above five minutes.
SELECT raceId, driverId, lap, milliseconds, src_file FROM laptimes
WHERE milliseconds <= 0 OR milliseconds > 300000

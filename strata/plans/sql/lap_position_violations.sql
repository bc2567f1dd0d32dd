-- Lap rows whose running position is outside 1..20.
SELECT raceId, driverId, lap, position, src_file FROM laptimes WHERE position < 1 OR position > 20

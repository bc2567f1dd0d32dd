-- Result rows whose position and positionOrder are both set and differ.
SELECT resultId, raceId, driverId, position, positionOrder, src_file FROM results WHERE position <> positionOrder

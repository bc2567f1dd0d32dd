-- One row per element of every stored reply's response array, finish object lifted.
WITH el AS (
  SELECT fetched_at, url, unnest(from_json(body::JSON -> 'response', '["JSON"]')) AS e FROM team_responses)
SELECT fetched_at, url,
  CAST(e ->> 'id' AS INTEGER) AS id, e ->> 'name' AS name, e ->> 'logo' AS logo, e ->> 'base' AS base,
  CAST(e ->> 'first_team_entry' AS INTEGER) AS first_team_entry,
  CAST(e ->> 'world_championships' AS INTEGER) AS world_championships,
  CAST(e -> 'highest_race_finish' ->> 'position' AS INTEGER) AS position,
  CAST(e -> 'highest_race_finish' ->> 'number' AS INTEGER) AS number,
  CAST(e ->> 'pole_positions' AS INTEGER) AS pole_positions, CAST(e ->> 'fastest_laps' AS INTEGER) AS fastest_laps,
  e ->> 'president' AS president, e ->> 'director' AS director, e ->> 'technical_manager' AS technical_manager,
  e ->> 'chassis' AS chassis, e ->> 'engine' AS engine, e ->> 'tyres' AS tyres
FROM el

-- Team dimension: silver teams without the logo link and lineage, null token made NULL.
WITH s_teams AS (
WITH replies AS (SELECT DISTINCT fetched_at, url, body FROM team_responses),
  el AS (
    SELECT fetched_at, url, unnest(from_json(body::JSON -> 'response', '["JSON"]')) AS e FROM replies),
  flat AS (
    SELECT fetched_at, url,
      CAST(e ->> 'id' AS INTEGER) AS id, e ->> 'name' AS name, e ->> 'logo' AS logo, e ->> 'base' AS base,
      CAST(e ->> 'first_team_entry' AS INTEGER) AS first_team_entry,
      CAST(e ->> 'world_championships' AS INTEGER) AS world_championships,
      CAST(e -> 'highest_race_finish' ->> 'position' AS INTEGER) AS position,
      CAST(e -> 'highest_race_finish' ->> 'number' AS INTEGER) AS number,
      CAST(e ->> 'pole_positions' AS INTEGER) AS pole_positions, CAST(e ->> 'fastest_laps' AS INTEGER) AS fastest_laps,
      e ->> 'president' AS president, e ->> 'director' AS director, e ->> 'technical_manager' AS technical_manager,
      e ->> 'chassis' AS chassis, e ->> 'engine' AS engine, e ->> 'tyres' AS tyres
    FROM el),
  failing AS (
    SELECT DISTINCT fetched_at, url FROM (
      SELECT fetched_at, url, id FROM (SELECT DISTINCT * FROM flat WHERE id IS NOT NULL)
      GROUP BY fetched_at, url, id HAVING count(*) > 1)),
  passing AS (SELECT * FROM flat f WHERE NOT EXISTS (
    SELECT 1 FROM failing x WHERE x.fetched_at = f.fetched_at AND x.url = f.url)),
  latest AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT p.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, url DESC) AS rn
      FROM passing p WHERE id IS NOT NULL)
    WHERE rn = 1),
  chosen AS (SELECT * FROM latest UNION ALL SELECT DISTINCT * FROM passing WHERE id IS NULL)
  SELECT id, name, logo, base, first_team_entry, world_championships, position, number, pole_positions,
         fastest_laps, president, director, technical_manager, chassis, engine, tyres,
         url AS input_file_name, CAST(fetched_at AS DATE) AS date_part
  FROM chosen)
SELECT id, nullif(name, chr(92) || 'N') AS name, nullif(base, chr(92) || 'N') AS base, first_team_entry,
       world_championships, position, number, pole_positions, fastest_laps,
       nullif(president, chr(92) || 'N') AS president, nullif(director, chr(92) || 'N') AS director,
       nullif(technical_manager, chr(92) || 'N') AS technical_manager, nullif(chassis, chr(92) || 'N') AS chassis,
       nullif(engine, chr(92) || 'N') AS engine, nullif(tyres, chr(92) || 'N') AS tyres
FROM s_teams

-- Circuit rows (repeats kept) with edge white space in name, location or country, or a
-- missing or non-web URL (absolute http or https with a host).
SELECT circuitId, src_file, issue FROM (
  SELECT circuitId, src_file, 'name_space' AS issue FROM circuits WHERE regexp_matches(name, '^\s|\s$')
  UNION ALL SELECT circuitId, src_file, 'location_space' FROM circuits WHERE regexp_matches(location, '^\s|\s$')
  UNION ALL SELECT circuitId, src_file, 'country_space' FROM circuits WHERE regexp_matches(country, '^\s|\s$')
  UNION ALL SELECT circuitId, src_file, 'url_missing' FROM circuits WHERE url IS NULL
  UNION ALL SELECT circuitId, src_file, 'url_invalid' FROM circuits
  WHERE url IS NOT NULL AND NOT regexp_matches(lower(url), '^https?://[^/?#\s]+'))

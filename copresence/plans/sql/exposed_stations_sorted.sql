WITH nlog AS (SELECT CASE WHEN station_id IS NULL THEN NULL WHEN regexp_matches(station_id, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(station_id) AS BIGINT) IS NOT NULL THEN CAST(trim(station_id) AS BIGINT) ELSE error('non-numeric identifier in station_id: ' || station_id) END AS station_id, ts, kind, CASE WHEN person_id IS NULL THEN NULL WHEN regexp_matches(person_id, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(person_id) AS BIGINT) IS NOT NULL THEN CAST(trim(person_id) AS BIGINT) ELSE error('non-numeric identifier in person_id: ' || person_id) END AS person_id FROM presence_log),
nwl AS (SELECT DISTINCT CASE WHEN person_id IS NULL THEN NULL WHEN regexp_matches(person_id, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(person_id) AS BIGINT) IS NOT NULL THEN CAST(trim(person_id) AS BIGINT) ELSE error('non-numeric identifier in person_id: ' || person_id) END AS person_id FROM watchlist),
nlisted AS (SELECT l.* FROM nlog l WHERE EXISTS (SELECT 1 FROM nwl w WHERE w.person_id IS NOT DISTINCT FROM l.person_id)),
nexposed AS (SELECT DISTINCT station_id FROM nlisted)
SELECT CAST(row_number() OVER (ORDER BY station_id NULLS LAST) AS BIGINT) AS position, station_id FROM nexposed

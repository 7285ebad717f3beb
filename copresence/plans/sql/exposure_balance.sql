WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id))
SELECT station_id,
  CAST(count(*) FILTER (WHERE kind = 1 AND ts IS NOT NULL) AS BIGINT) AS n_enters,
  CAST(count(*) FILTER (WHERE kind = 2 AND ts IS NOT NULL) AS BIGINT) AS n_exits,
  CAST(count(*) FILTER (WHERE NOT (kind IN (1, 2) AND ts IS NOT NULL) OR kind IS NULL) AS BIGINT) AS n_other,
  CAST(least(count(*) FILTER (WHERE kind = 1 AND ts IS NOT NULL), count(*) FILTER (WHERE kind = 2 AND ts IS NOT NULL)) AS BIGINT) AS n_windows
FROM listed GROUP BY station_id

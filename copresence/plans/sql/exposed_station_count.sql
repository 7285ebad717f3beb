WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id)),
exposed AS (SELECT DISTINCT station_id FROM listed)
SELECT CAST(count(*) AS BIGINT) AS n_stations FROM exposed

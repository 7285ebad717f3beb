WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id)),
exposed AS (SELECT DISTINCT station_id FROM listed),
at_exposed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM exposed e WHERE e.station_id IS NOT DISTINCT FROM l.station_id))
SELECT (SELECT CAST(min(ts) AS BIGINT) FROM presence_log) AS min_ts,
  (SELECT CAST(max(ts) AS BIGINT) FROM presence_log) AS max_ts,
  (SELECT CAST(count(*) AS BIGINT) FROM exposed) AS n_exposed_stations,
  (SELECT CAST(count(*) AS BIGINT) FROM at_exposed) AS n_exposed_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM listed) AS n_watchlisted_rows

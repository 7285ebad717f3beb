WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id)),
exposed AS (SELECT DISTINCT station_id FROM listed)
SELECT e.station_id,
  coalesce((SELECT list_sort(list(l.ts)) FROM listed l WHERE l.station_id IS NOT DISTINCT FROM e.station_id AND l.kind = 1 AND l.ts IS NOT NULL), []::BIGINT[]) AS enters,
  coalesce((SELECT list_sort(list(l.ts)) FROM listed l WHERE l.station_id IS NOT DISTINCT FROM e.station_id AND l.kind = 2 AND l.ts IS NOT NULL), []::BIGINT[]) AS exits
FROM exposed e

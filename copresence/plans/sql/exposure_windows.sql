WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id)),
enters AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS i
  FROM listed WHERE kind = 1 AND ts IS NOT NULL),
exits AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS i
  FROM listed WHERE kind = 2 AND ts IS NOT NULL),
windows AS (SELECT e.station_id, least(e.ts, x.ts) AS lo, greatest(e.ts, x.ts) AS hi
  FROM enters e JOIN exits x ON e.station_id IS NOT DISTINCT FROM x.station_id AND e.i = x.i)
SELECT station_id, lo, hi FROM windows

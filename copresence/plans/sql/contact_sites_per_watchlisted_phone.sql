WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id)),
enters AS (SELECT station_id, person_id, ts, row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS i
  FROM listed WHERE kind = 1 AND ts IS NOT NULL),
exits AS (SELECT station_id, person_id, ts, row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS i
  FROM listed WHERE kind = 2 AND ts IS NOT NULL),
windows AS (SELECT e.station_id, e.person_id AS owner, least(e.ts, x.ts) AS lo, greatest(e.ts, x.ts) AS hi
  FROM enters e JOIN exits x ON e.station_id IS NOT DISTINCT FROM x.station_id
  AND e.person_id IS NOT DISTINCT FROM x.person_id AND e.i = x.i),
numbered AS (SELECT station_id, person_id, ts,
  row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS r FROM presence_log WHERE ts IS NOT NULL),
visits AS (SELECT row_number() OVER () AS visit, station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
  FROM numbered GROUP BY station_id, person_id, (r + 1) // 2 HAVING count(*) = 2),
met AS (SELECT DISTINCT w.owner, v.visit, v.station_id, v.person_id, v.entry_ts, v.exit_ts
  FROM visits v JOIN windows w ON w.station_id IS NOT DISTINCT FROM v.station_id
  AND w.lo <= v.exit_ts AND w.hi >= v.entry_ts AND w.owner IS DISTINCT FROM v.person_id)
SELECT owner AS watchlist_person_id, station_id, person_id, entry_ts, exit_ts FROM met

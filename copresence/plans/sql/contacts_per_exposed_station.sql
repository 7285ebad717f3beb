WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
listed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM l.person_id)),
exposed AS (SELECT DISTINCT station_id FROM listed),
at_exposed AS (SELECT l.station_id, l.ts, l.kind, l.person_id FROM presence_log l
  WHERE EXISTS (SELECT 1 FROM exposed e WHERE e.station_id IS NOT DISTINCT FROM l.station_id)),
enters AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS i
  FROM listed WHERE kind = 1 AND ts IS NOT NULL),
exits AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS i
  FROM listed WHERE kind = 2 AND ts IS NOT NULL),
windows AS (SELECT e.station_id, least(e.ts, x.ts) AS lo, greatest(e.ts, x.ts) AS hi
  FROM enters e JOIN exits x ON e.station_id IS NOT DISTINCT FROM x.station_id AND e.i = x.i),
numbered AS (SELECT station_id, person_id, ts,
  row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS r FROM at_exposed WHERE ts IS NOT NULL),
visits AS (SELECT station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
  FROM numbered GROUP BY station_id, person_id, (r + 1) // 2 HAVING count(*) = 2),
overlap AS (SELECT v.station_id, v.person_id, v.entry_ts, v.exit_ts FROM visits v WHERE EXISTS (
  SELECT 1 FROM windows w WHERE w.station_id IS NOT DISTINCT FROM v.station_id
  AND w.lo <= v.exit_ts AND w.hi >= v.entry_ts))
SELECT e.station_id,
  (SELECT CAST(count(DISTINCT coalesce(a.person_id, '<null>')) + 0 AS BIGINT) FROM (SELECT DISTINCT person_id FROM at_exposed x WHERE x.station_id IS NOT DISTINCT FROM e.station_id) a) AS n_station_contacts,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT person_id FROM overlap o WHERE o.station_id IS NOT DISTINCT FROM e.station_id) b) AS n_time_contacts
FROM exposed e

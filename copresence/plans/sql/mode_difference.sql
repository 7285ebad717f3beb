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
balance AS (SELECT station_id, count(*) FILTER (WHERE kind = 1) AS ne, count(*) FILTER (WHERE kind = 2) AS nx
  FROM listed WHERE ts IS NOT NULL AND kind IN (1, 2) GROUP BY station_id),
exits_t AS (SELECT x.station_id, x.ts, x.i - greatest(b.nx - b.ne, 0) AS i
  FROM exits x JOIN balance b ON x.station_id IS NOT DISTINCT FROM b.station_id),
windows_t AS (SELECT e.station_id, least(e.ts, x.ts) AS lo, greatest(e.ts, x.ts) AS hi
  FROM enters e JOIN exits_t x ON e.station_id IS NOT DISTINCT FROM x.station_id AND e.i = x.i),
numbered AS (SELECT station_id, person_id, ts,
  row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS r FROM at_exposed WHERE ts IS NOT NULL),
visits AS (SELECT station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
  FROM numbered GROUP BY station_id, person_id, (r + 1) // 2 HAVING count(*) = 2),
overlap AS (SELECT v.station_id, v.person_id, v.entry_ts, v.exit_ts FROM visits v WHERE EXISTS (
  SELECT 1 FROM windows w WHERE w.station_id IS NOT DISTINCT FROM v.station_id
  AND w.lo <= v.exit_ts AND w.hi >= v.entry_ts)),
overlap_t AS (SELECT v.station_id, v.person_id, v.entry_ts, v.exit_ts FROM visits v WHERE EXISTS (
  SELECT 1 FROM windows_t w WHERE w.station_id IS NOT DISTINCT FROM v.station_id
  AND w.lo <= v.exit_ts AND w.hi >= v.entry_ts)),
odd AS (SELECT station_id, person_id FROM at_exposed GROUP BY station_id, person_id
  HAVING count(ts) % 2 = 1),
strict_list AS (SELECT DISTINCT person_id FROM overlap),
tolerant_list AS (SELECT person_id FROM overlap_t UNION SELECT person_id FROM odd)
SELECT person_id, true AS in_strict, false AS in_tolerant FROM strict_list s
  WHERE NOT EXISTS (SELECT 1 FROM tolerant_list t WHERE t.person_id IS NOT DISTINCT FROM s.person_id)
UNION ALL
SELECT DISTINCT person_id, false AS in_strict, true AS in_tolerant FROM tolerant_list t
  WHERE NOT EXISTS (SELECT 1 FROM strict_list s WHERE s.person_id IS NOT DISTINCT FROM t.person_id)

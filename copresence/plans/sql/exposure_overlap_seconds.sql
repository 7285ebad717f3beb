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
marked AS (SELECT station_id, lo, hi, max(hi) OVER (PARTITION BY station_id ORDER BY lo, hi
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM windows),
named AS (SELECT station_id, lo, hi, count(*) FILTER (WHERE reached IS NULL OR lo > reached)
  OVER (PARTITION BY station_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run FROM marked),
merged AS (SELECT station_id, min(lo) AS lo, max(hi) AS hi FROM named GROUP BY station_id, run),
numbered AS (SELECT station_id, person_id, ts,
  row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS r FROM at_exposed WHERE ts IS NOT NULL),
visits AS (SELECT station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
  FROM numbered GROUP BY station_id, person_id, (r + 1) // 2 HAVING count(*) = 2)
SELECT v.station_id, v.person_id,
  CAST(sum(least(v.exit_ts, m.hi) - greatest(v.entry_ts, m.lo)) AS BIGINT) AS overlap_seconds
FROM visits v JOIN merged m ON m.station_id IS NOT DISTINCT FROM v.station_id
  AND m.lo <= v.exit_ts AND m.hi >= v.entry_ts
GROUP BY v.station_id, v.person_id

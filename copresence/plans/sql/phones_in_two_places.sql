WITH numbered AS (SELECT station_id, person_id, ts,
  row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS r FROM presence_log WHERE ts IS NOT NULL),
visits AS (SELECT station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
  FROM numbered WHERE station_id IS NOT NULL AND person_id IS NOT NULL
  GROUP BY station_id, person_id, (r + 1) // 2 HAVING count(*) = 2)
SELECT station_id, person_id, entry_ts, exit_ts FROM visits v WHERE EXISTS (
  SELECT 1 FROM visits o WHERE o.person_id = v.person_id AND o.station_id <> v.station_id
  AND o.entry_ts < v.exit_ts AND v.entry_ts < o.exit_ts)

WITH wl AS (SELECT DISTINCT person_id FROM watchlist),
received AS (SELECT *, CAST(floor(received_ts / 86400) AS INT) AS day FROM presence_feed),
nights AS (SELECT DISTINCT day AS night FROM received),
feed AS (SELECT night, station_id, ts, kind, person_id FROM received JOIN nights ON day <= night WHERE ts IS NOT NULL),
listed AS (SELECT * FROM feed f WHERE EXISTS (SELECT 1 FROM wl WHERE wl.person_id IS NOT DISTINCT FROM f.person_id)),
ends AS (SELECT night, station_id, kind, ts, row_number() OVER (PARTITION BY night, station_id, kind ORDER BY ts) AS i
  FROM listed WHERE kind IN (1, 2)),
windows AS (SELECT e.night, e.station_id, least(e.ts, x.ts) AS lo, greatest(e.ts, x.ts) AS hi
  FROM ends e JOIN ends x ON e.station_id IS NOT DISTINCT FROM x.station_id AND e.night = x.night AND e.i = x.i
  WHERE e.kind = 1 AND x.kind = 2),
numbered AS (SELECT *, row_number() OVER (PARTITION BY night, station_id, person_id ORDER BY ts) AS r FROM feed),
visits AS (SELECT night, station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
  FROM numbered GROUP BY night, station_id, person_id, (r + 1) // 2 HAVING count(*) = 2),
lists AS (SELECT DISTINCT night, person_id FROM visits v WHERE EXISTS (
  SELECT 1 FROM windows w WHERE w.station_id IS NOT DISTINCT FROM v.station_id
  AND w.night = v.night AND w.lo <= v.exit_ts AND w.hi >= v.entry_ts))
SELECT person_id, DATE '1970-01-01' + min(night) AS notified_day, max(night) = (SELECT max(night) FROM nights) AS still_listed
FROM lists GROUP BY person_id

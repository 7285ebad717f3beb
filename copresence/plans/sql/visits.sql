WITH numbered AS (SELECT station_id, person_id, ts,
  row_number() OVER (PARTITION BY station_id, person_id ORDER BY ts) AS r FROM presence_log WHERE ts IS NOT NULL)
SELECT station_id, person_id, min(ts) AS entry_ts, max(ts) AS exit_ts
FROM numbered GROUP BY station_id, person_id, (r + 1) // 2 HAVING count(*) = 2

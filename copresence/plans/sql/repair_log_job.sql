WITH events AS (
  SELECT DISTINCT station_id, person_id, ts, kind FROM presence_log
  WHERE station_id <> '' AND person_id <> '' AND ts IS NOT NULL AND kind IN (1, 2)
), times AS (
  SELECT station_id, person_id, ts, CASE WHEN count(*) = 1 THEN min(kind) END AS single FROM events GROUP BY ALL
), known AS (
  SELECT *, last_value(single IGNORE NULLS) OVER (
    PARTITION BY station_id, person_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_kind
  FROM times
), ordered AS (
  SELECT e.*, row_number() OVER (PARTITION BY station_id, person_id
    ORDER BY ts, CASE WHEN last_kind = 1 THEN -kind ELSE kind END) AS i
  FROM events e JOIN known USING (station_id, person_id, ts)
), neighbours AS (
  SELECT *, lag(kind) OVER w AS kind_before, lead(kind) OVER w AS kind_after, lead(ts) OVER w AS ts_after
  FROM ordered WINDOW w AS (PARTITION BY station_id, person_id ORDER BY i)
), steps AS (
  SELECT person_id, ts, lag(ts) OVER w AS earlier, lead(ts) OVER w AS later
  FROM (SELECT DISTINCT person_id, ts FROM events) WINDOW w AS (PARTITION BY person_id ORDER BY ts)
)
SELECT station_id, person_id,
  CASE WHEN kind = 1 THEN ts ELSE earlier END AS entry_ts,
  CASE WHEN kind = 2 THEN ts WHEN kind_after = 2 THEN ts_after ELSE later END AS exit_ts,
  kind = 2 AS entry_lost,
  kind = 1 AND kind_after IS DISTINCT FROM 2 AS exit_lost
FROM neighbours JOIN steps USING (person_id, ts)
WHERE kind = 1 OR kind_before IS DISTINCT FROM 1

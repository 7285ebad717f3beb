WITH seen AS (SELECT DISTINCT station_id, ts // 86400 AS d, person_id FROM presence_log
  WHERE ts IS NOT NULL AND person_id IS NOT NULL),
days AS (SELECT DISTINCT station_id, d FROM seen)
SELECT a.station_id, DATE '1970-01-01' + CAST(a.d AS INTEGER) AS first_day,
  DATE '1970-01-01' + CAST(b.d AS INTEGER) AS last_day, count(DISTINCT s.person_id) AS n_visitors
FROM days a
JOIN days b ON a.station_id IS NOT DISTINCT FROM b.station_id AND a.d <= b.d
JOIN seen s ON s.station_id IS NOT DISTINCT FROM a.station_id AND s.d BETWEEN a.d AND b.d
GROUP BY a.station_id, a.d, b.d

-- Hourly count and mean speed per site and direction of classified passages.
WITH p AS (SELECT regexp_replace(site_id, '^''?0*', '') AS site_id, direction_name, CASE class_name WHEN 'Artic' THEN 'Articulated' WHEN 'Bus' THEN 'Heavy Rigid' WHEN 'Car' THEN 'Car' WHEN 'Car+T' THEN 'Car' WHEN 'Mcl' THEN 'Motorcycle' WHEN 'Rigid' THEN 'Heavy Rigid' ELSE 'Others' END AS class_name, speed, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM passages WHERE class_name IS NOT NULL AND class_name <> 'Class 0')
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       site_id, direction_name, avg(speed::DOUBLE) AS avg_speed, count(*)::BIGINT AS count_vol
FROM p WHERE ts IS NOT NULL
GROUP BY ALL

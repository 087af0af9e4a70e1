-- Daily weighted mean speed and count on the weekday of the latest day.
WITH p AS (SELECT regexp_replace(site_id, '^''?0*', '') AS site_id, direction_name, CASE class_name WHEN 'Artic' THEN 'Articulated' WHEN 'Bus' THEN 'Heavy Rigid' WHEN 'Car' THEN 'Car' WHEN 'Car+T' THEN 'Car' WHEN 'Mcl' THEN 'Motorcycle' WHEN 'Rigid' THEN 'Heavy Rigid' ELSE 'Others' END AS class_name, speed, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM passages WHERE class_name IS NOT NULL AND class_name <> 'Class 0'),
m AS (SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, site_id, direction_name, class_name, avg(speed::DOUBLE) AS avg_speed, count(*)::BIGINT AS count_vol FROM p WHERE ts IS NOT NULL GROUP BY ALL),
d AS (SELECT date_trunc('day', window_start) AS dt, sum(avg_speed * count_vol) FILTER (WHERE avg_speed IS NOT NULL) / nullif(sum(count_vol) FILTER (WHERE avg_speed IS NOT NULL), 0) AS avg_speed, sum(count_vol)::BIGINT AS cnt FROM m GROUP BY ALL)
SELECT dt, strftime(dt, '%Y-%m-%d %a') AS dt_str, avg_speed, cnt FROM d WHERE isodow(dt) = (SELECT isodow(max(dt)) FROM d)

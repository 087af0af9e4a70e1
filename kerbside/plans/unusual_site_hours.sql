-- Hours whose vehicle count is far from the median of the site's other days with the same weekday.
WITH p AS (SELECT regexp_replace(site_id, '^''?0*', '') AS site_id, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM passages WHERE class_name IS NOT NULL AND class_name <> 'Class 0'),
hours AS (SELECT site_id, date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS vehicles FROM p WHERE ts IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT site_id, date_trunc('day', window_start)::TIMESTAMP AS dt FROM hours),
full_days AS (SELECT d.site_id, d.dt, h, d.dt + to_hours(h) AS window_start, coalesce(vehicles, 0)::BIGINT AS vehicles
              FROM days d CROSS JOIN range(24) r(h) LEFT JOIN hours x ON x.site_id IS NOT DISTINCT FROM d.site_id AND x.window_start = d.dt + to_hours(h)),
judged AS (SELECT a.site_id, a.window_start, a.vehicles, median(b.vehicles) AS usual
           FROM full_days a JOIN full_days b ON a.site_id IS NOT DISTINCT FROM b.site_id AND a.h = b.h AND isodow(a.dt) = isodow(b.dt) AND a.dt <> b.dt GROUP BY ALL)
SELECT *, (vehicles - usual) / CASE WHEN usual < 1 THEN 1 ELSE sqrt(usual) END AS deviation FROM judged
WHERE abs((vehicles - usual) / CASE WHEN usual < 1 THEN 1 ELSE sqrt(usual) END) >= 3

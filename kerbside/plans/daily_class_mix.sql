-- Vehicles per site, day and reported class, and the class's share of the site's day.
WITH p AS (SELECT regexp_replace(site_id, '^''?0*', '') AS site_id, direction_name, CASE class_name WHEN 'Artic' THEN 'Articulated' WHEN 'Bus' THEN 'Heavy Rigid' WHEN 'Car' THEN 'Car' WHEN 'Car+T' THEN 'Car' WHEN 'Mcl' THEN 'Motorcycle' WHEN 'Rigid' THEN 'Heavy Rigid' ELSE 'Others' END AS class_name, speed, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM passages WHERE class_name IS NOT NULL AND class_name <> 'Class 0'),
c AS (SELECT site_id, date_trunc('day', ts) AS dt, class_name, count(*)::BIGINT AS vehicles
      FROM p WHERE ts IS NOT NULL GROUP BY ALL)
SELECT site_id, dt, class_name, vehicles, vehicles / sum(vehicles) OVER (PARTITION BY site_id, dt) AS share FROM c

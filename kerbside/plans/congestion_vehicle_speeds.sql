-- Vehicles and their mean speed at each site of a route during its red spells, beside the site's speed outside them.
WITH e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs FROM journey_times j),
r AS (SELECT route, datetime, jt_secs FROM e WHERE jt_secs > 0),
q AS (SELECT route, quantile_disc(jt_secs, 0.8) AS p80 FROM r GROUP BY route),
points AS (SELECT route, datetime, max(jt_secs) AS value FROM r WHERE datetime IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, value >= p80 AS red, lag(value >= p80) OVER w AS red_before, lag(datetime) OVER w AS before FROM points JOIN q USING (route) WINDOW w AS (PARTITION BY route ORDER BY datetime)),
numbered AS (SELECT *, sum(CASE WHEN red_before AND datetime <= before + INTERVAL 15 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY route ORDER BY datetime) AS spell FROM marked),
spells AS (SELECT route, min(datetime) AS start_time, max(datetime) AS end_time FROM numbered WHERE red GROUP BY route, spell),
sites AS (SELECT DISTINCT routename AS route, siteident AS site_id FROM route_sites),
p AS (SELECT row_number() OVER () AS id, regexp_replace(site_id, '^''?0*', '') AS site_id, speed::DOUBLE AS speed, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM passages WHERE speed IS NOT NULL AND isfinite(speed)),
met AS (SELECT s.*, p.id, p.site_id, p.speed FROM spells s JOIN sites USING (route) JOIN p ON p.site_id = sites.site_id AND ts >= start_time AND ts < end_time + INTERVAL 15 MINUTE),
touched AS (SELECT DISTINCT route, site_id FROM met),
usual AS (SELECT t.route, t.site_id, avg(speed) AS usual_speed FROM touched t JOIN p ON p.site_id = t.site_id
          WHERE p.ts IS NOT NULL AND NOT EXISTS (SELECT 1 FROM met m WHERE m.route = t.route AND m.id = p.id) GROUP BY ALL)
SELECT m.route, m.start_time, m.end_time, m.site_id, count(*)::BIGINT AS vehicles, avg(speed) AS avg_speed, any_value(usual_speed) AS usual_speed
FROM met m LEFT JOIN usual u ON u.route = m.route AND u.site_id = m.site_id GROUP BY m.route, m.start_time, m.end_time, m.site_id

-- Share of vehicles above the posted limit per site and hour.
WITH p AS (SELECT regexp_replace(site_id, '^''?0*', '') AS site_id, speed, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM passages WHERE speed IS NOT NULL AND isfinite(speed))
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, site_id, limit_mph,
       count(*)::BIGINT AS vehicles, count(*) FILTER (WHERE speed > limit_mph)::BIGINT AS speeding,
       count(*) FILTER (WHERE speed > limit_mph) / count(*) AS share
FROM p JOIN site_limits ON site_id = siteident WHERE ts IS NOT NULL AND limit_mph IS NOT NULL GROUP BY ALL

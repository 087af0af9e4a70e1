-- Mean journey time and counted vehicles per route and quarter hour.
WITH e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs FROM journey_times j),
t AS (SELECT time_bucket(INTERVAL 15 MINUTE, datetime, TIMESTAMP '1970-01-01') AS window_start, route, avg(jt_secs) AS avg_jt_secs FROM e
      WHERE datetime IS NOT NULL AND jt_secs > 0 AND route IN (SELECT routename FROM route_sites) GROUP BY ALL),
c AS (SELECT date, cosit, volume FROM (SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, regexp_replace(regexp_replace(cosit, '[()^="$]', '', 'g'), '^0+', '') AS cosit, lane_description, direction_description, volume, avg_speed FROM counter_counts) UNION ALL
      SELECT date, cosit, volume FROM (SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, replace(regexp_replace(cosit, '[()^="$]', '', 'g'), 'MAC09000', '') AS cosit, CASE lane_description WHEN 'Channel 1' THEN 'SB_1' WHEN 'Channel 2' THEN 'SB_2' ELSE 'Others' END AS lane_description, direction_description, volume, avg_speed FROM device_counts)),
v AS (SELECT time_bucket(INTERVAL 15 MINUTE, date, TIMESTAMP '1970-01-01') AS window_start, routename AS route, sum(volume)::BIGINT AS volume, count(DISTINCT cosit)::BIGINT AS sites
      FROM c JOIN (SELECT DISTINCT routename, siteident FROM route_sites) ON cosit = siteident WHERE date IS NOT NULL AND volume IS NOT NULL GROUP BY ALL)
SELECT t.window_start, t.route, avg_jt_secs, volume, coalesce(sites, 0) AS sites FROM t LEFT JOIN v ON t.window_start = v.window_start AND t.route = v.route

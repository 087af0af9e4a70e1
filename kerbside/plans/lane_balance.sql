-- Volume and share of each lane per count site and day.
WITH m AS (SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, regexp_replace(regexp_replace(cosit, '[()^="$]', '', 'g'), '^0+', '') AS cosit, lane_description, direction_description, volume, avg_speed FROM counter_counts UNION ALL SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, replace(regexp_replace(cosit, '[()^="$]', '', 'g'), 'MAC09000', '') AS cosit, CASE lane_description WHEN 'Channel 1' THEN 'SB_1' WHEN 'Channel 2' THEN 'SB_2' ELSE 'Others' END AS lane_description, direction_description, volume, avg_speed FROM device_counts)
, d AS (SELECT cosit, date_trunc('day', date) AS dt, lane_description, sum(volume)::BIGINT AS volume FROM m WHERE date IS NOT NULL GROUP BY ALL)
SELECT cosit, dt, lane_description, volume, volume / nullif(sum(volume) OVER (PARTITION BY cosit, dt), 0) AS share FROM d

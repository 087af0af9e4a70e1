-- Daily volume per location on days sharing the weekday of the location's latest day, without Chester Rd.
WITH m AS (SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, regexp_replace(regexp_replace(cosit, '[()^="$]', '', 'g'), '^0+', '') AS cosit, lane_description, direction_description, volume, avg_speed FROM counter_counts UNION ALL SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, replace(regexp_replace(cosit, '[()^="$]', '', 'g'), 'MAC09000', '') AS cosit, CASE lane_description WHEN 'Channel 1' THEN 'SB_1' WHEN 'Channel 2' THEN 'SB_2' ELSE 'Others' END AS lane_description, direction_description, volume, avg_speed FROM device_counts),
l AS (SELECT m.*, s.locname, s.lat, s.lon FROM m LEFT JOIN sensors s ON m.cosit = s.siteident),
k AS (SELECT * FROM l WHERE locname IS NOT NULL AND date IS NOT NULL AND locname <> 'Chester Rd'),
d AS (SELECT date_trunc('day', date) AS dt, locname, sum(volume)::BIGINT AS sum_vol FROM k GROUP BY ALL),
x AS (SELECT locname, max(dt) AS latest FROM d GROUP BY locname)
SELECT d.dt, strftime(d.dt, '%Y-%m-%d %a') AS dt_str, d.sum_vol, d.locname FROM d JOIN x ON d.locname = x.locname AND isodow(d.dt) = isodow(x.latest)

-- Device counts as the six shared columns.
SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, replace(regexp_replace(cosit, '[()^="$]', '', 'g'), 'MAC09000', '') AS cosit, CASE lane_description WHEN 'Channel 1' THEN 'SB_1' WHEN 'Channel 2' THEN 'SB_2' ELSE 'Others' END AS lane_description, direction_description, volume, avg_speed FROM device_counts

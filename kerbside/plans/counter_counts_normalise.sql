-- Counter counts as the six shared columns.
SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, regexp_replace(regexp_replace(cosit, '[()^="$]', '', 'g'), '^0+', '') AS cosit, lane_description, direction_description, volume, avg_speed FROM counter_counts

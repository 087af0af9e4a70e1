-- Passages per site, with first and last time seen, for sites without a sensor lookup row.
SELECT regexp_replace(site_id, '^''?0*', '') AS site, count(*)::BIGINT AS passage_count, min(CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS first_seen, max(CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS last_seen
FROM passages p WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.siteident = regexp_replace(site_id, '^''?0*', ''))
GROUP BY 1

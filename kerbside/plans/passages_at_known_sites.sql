-- Passages per site for sites that have a sensor lookup row.
SELECT regexp_replace(site_id, '^''?0*', '') AS site, count(*)::BIGINT AS passage_count
FROM passages WHERE regexp_replace(site_id, '^''?0*', '') IN (SELECT siteident FROM sensors)
GROUP BY 1

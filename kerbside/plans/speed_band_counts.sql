-- Passages per site and speed band (bands [0,20), [20,30), [30,40), [40,50), [50,60), [60, inf)).
WITH b(band, lo, hi) AS (VALUES ('0-20', 0.0, 20.0), ('20-30', 20.0, 30.0), ('30-40', 30.0, 40.0),
                               ('40-50', 40.0, 50.0), ('50-60', 50.0, 60.0), ('60+', 60.0, NULL))
SELECT regexp_replace(site_id, '^''?0*', '') AS site, b.band, count(*)::BIGINT AS passages
FROM passages p JOIN b ON p.speed::DOUBLE >= b.lo AND (b.hi IS NULL OR p.speed::DOUBLE < b.hi)
GROUP BY ALL

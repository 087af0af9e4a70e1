-- Daily volume and share of each counter vehicle class per site.
WITH c AS (SELECT regexp_replace(regexp_replace(cosit, '[()^="$]', '', 'g'), '^0+', '') AS site, date_trunc('day', CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS dt,
                  class1vol, class2vol, class3vol, class4vol, class5vol, class6vol FROM counter_counts),
l AS (SELECT site, dt, 1 AS class_no, class1vol AS vol FROM c UNION ALL SELECT site, dt, 2, class2vol FROM c
      UNION ALL SELECT site, dt, 3, class3vol FROM c UNION ALL SELECT site, dt, 4, class4vol FROM c
      UNION ALL SELECT site, dt, 5, class5vol FROM c UNION ALL SELECT site, dt, 6, class6vol FROM c),
d AS (SELECT site, dt, class_no, sum(vol)::BIGINT AS volume FROM l WHERE dt IS NOT NULL GROUP BY ALL)
SELECT site, dt, class_no, volume, volume / nullif(sum(volume) OVER (PARTITION BY site, dt), 0) AS share FROM d

-- Mean speed per upper-cased class and direction over 10-minute windows starting every 5 minutes.
WITH p AS (SELECT upper(class_name) AS class_name_up, direction_name AS compass_bearing, speed, CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS ts
           FROM passages WHERE headway >= 0),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') - k.k * INTERVAL 5 MINUTE AS window_start,
             class_name_up, compass_bearing, speed
      FROM p, (VALUES (0), (1)) AS k(k) WHERE ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, class_name_up, compass_bearing,
       avg(speed::DOUBLE) AS avg_spd
FROM w GROUP BY ALL

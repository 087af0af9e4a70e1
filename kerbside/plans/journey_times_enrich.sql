-- Journey readings with time, seconds and the route's path.
WITH e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs, rp.coord FROM journey_times j LEFT JOIN route_paths rp ON j.route = rp.routename)
SELECT * FROM e

-- Every positive timed reading coloured against its route's p60 and p80.
WITH e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs FROM journey_times j),
r AS (SELECT route, jt_secs, count(*) OVER (PARTITION BY route ORDER BY jt_secs) AS cum, count(*) OVER (PARTITION BY route) AS total FROM e WHERE jt_secs > 0),
pct AS (SELECT route, min(CASE WHEN cum * 100 >= total * 60 THEN jt_secs END)::INT AS p60, min(CASE WHEN cum * 100 >= total * 80 THEN jt_secs END)::INT AS p80 FROM r GROUP BY route)
SELECT e.route, e.datetime, e.jt_secs, CASE WHEN e.jt_secs < pct.p60 THEN '#42f542' WHEN e.jt_secs < pct.p80 THEN '#fcb43f' ELSE '#ff1f1f' END AS color FROM e JOIN pct ON e.route = pct.route WHERE e.jt_secs > 0 AND e.datetime IS NOT NULL

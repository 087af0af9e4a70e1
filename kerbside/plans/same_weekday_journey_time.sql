-- Daily mean positive journey time per route on the weekday of the route's latest day.
WITH e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs FROM journey_times j),
t AS (SELECT * FROM e WHERE datetime IS NOT NULL),
x AS (SELECT route, max(date_trunc('day', datetime)) AS latest FROM t GROUP BY route),
d AS (SELECT route, date_trunc('day', datetime) AS dt, avg(jt_secs) FILTER (WHERE jt_secs > 0) AS a, count(*) FILTER (WHERE jt_secs > 0) AS n FROM t GROUP BY ALL)
SELECT d.dt, strftime(d.dt, '%Y-%m-%d %a') AS dt_str, d.a AS avg_jt_secs, d.route FROM d JOIN x ON d.route = x.route AND isodow(d.dt) = isodow(x.latest) WHERE d.n > 0

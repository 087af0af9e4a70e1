-- Positive readings, exact median and 95th percentile, and buffer index per route and hour of day.
WITH e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs FROM journey_times j),
h AS (SELECT route, hour(datetime)::INT AS hour, jt_secs FROM e WHERE datetime IS NOT NULL AND jt_secs > 0),
r AS (SELECT route, hour, jt_secs, count(*) OVER (PARTITION BY route, hour ORDER BY jt_secs) AS cum,
             count(*) OVER (PARTITION BY route, hour) AS total FROM h),
q AS (SELECT route, hour, max(total)::BIGINT AS readings, min(CASE WHEN cum * 100 >= total * 50 THEN jt_secs END)::INT AS p50,
             min(CASE WHEN cum * 100 >= total * 95 THEN jt_secs END)::INT AS p95 FROM r GROUP BY route, hour)
SELECT route, hour, readings, p50, p95, (p95 - p50) / nullif(p50, 0) AS buffer_index FROM q

-- Journey sheets unpivoted, enriched and banded as the congestion map.
WITH h AS (SELECT sheet_route, cells AS header FROM journey_sheets WHERE row_no = 0),
b AS (SELECT sheet_route, cells FROM journey_sheets WHERE row_no > 0 AND cells[1] IS NOT NULL AND cells[1] <> ''),
sx AS (SELECT b.sheet_route AS route, b.cells[1] AS time, h.header[i] AS hd, b.cells[i] AS cell FROM b JOIN h USING (sheet_route), LATERAL (SELECT unnest(range(2, len(h.header) + 1)) AS i) AS r),
sr AS (SELECT time, strftime(TRY_CAST('20' || substr(hd, 11, 2) || '-' || substr(hd, 8, 2) || '-' || substr(hd, 5, 2) AS DATE), '%Y-%m-%d') AS date, CASE WHEN cell IS NULL THEN '' WHEN cell = '-' THEN '00:00:00' ELSE cell END AS jt, route FROM sx WHERE regexp_full_match(hd, '[A-Za-z]{3} [0-9]{2}/[0-9]{2}/[0-9]{2}')),
s AS (SELECT * FROM sr WHERE date IS NOT NULL),
e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs FROM s j),
r AS (SELECT route, jt_secs, count(*) OVER (PARTITION BY route ORDER BY jt_secs) AS cum, count(*) OVER (PARTITION BY route) AS total FROM e WHERE jt_secs > 0),
pct AS (SELECT route, min(CASE WHEN cum * 100 >= total * 60 THEN jt_secs END)::INT AS p60, min(CASE WHEN cum * 100 >= total * 80 THEN jt_secs END)::INT AS p80 FROM r GROUP BY route),
x AS (SELECT route, max(datetime) AS latest FROM e WHERE jt_secs > 0 GROUP BY route)
SELECT e.route, e.jt_secs, CASE WHEN e.jt_secs < pct.p60 THEN '#42f542' WHEN e.jt_secs < pct.p80 THEN '#fcb43f' ELSE '#ff1f1f' END AS color, rp.coord FROM e JOIN x ON e.route = x.route AND e.datetime = x.latest JOIN pct ON pct.route = e.route JOIN route_paths rp ON rp.routename = e.route

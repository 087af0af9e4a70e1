-- The journey-times workflow over the four journey topics.
WITH jt AS (SELECT CASE WHEN json_type(v, '$."time"') = 'VARCHAR' THEN json_extract_string(v, '$."time"') WHEN json_type(v, '$."time"') <> 'NULL' THEN json_extract(v, '$."time"')::VARCHAR END AS "time", CASE WHEN json_type(v, '$."date"') = 'VARCHAR' THEN json_extract_string(v, '$."date"') WHEN json_type(v, '$."date"') <> 'NULL' THEN json_extract(v, '$."date"')::VARCHAR END AS "date", CASE WHEN json_type(v, '$."jt"') = 'VARCHAR' THEN json_extract_string(v, '$."jt"') WHEN json_type(v, '$."jt"') <> 'NULL' THEN json_extract(v, '$."jt"')::VARCHAR END AS "jt", CASE WHEN json_type(v, '$."route"') = 'VARCHAR' THEN json_extract_string(v, '$."route"') WHEN json_type(v, '$."route"') <> 'NULL' THEN json_extract(v, '$."route"')::VARCHAR END AS "route" FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS v0 FROM feed_messages WHERE topic IN ('jt.r1', 'jt.r2', 'jt.r3', 'jt.r4')))),
e AS (SELECT j.jt, j.route, CASE WHEN regexp_full_match((j.date || ' ' || j.time), '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace((j.date || ' ' || j.time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime, CASE WHEN regexp_full_match(j.jt, '([0-9]{2}):([0-9]{2})(:([0-9]{2}))?') AND CAST(substr(j.jt, 1, 2) AS INT) < 24 AND CAST(substr(j.jt, 4, 2) AS INT) < 60 AND coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0) < 60 THEN (3600 * CAST(substr(j.jt, 1, 2) AS INT) + 60 * CAST(substr(j.jt, 4, 2) AS INT) + coalesce(TRY_CAST(substr(j.jt, 7, 2) AS INT), 0))::INT END AS jt_secs, rp.coord FROM jt j LEFT JOIN route_paths rp ON j.route = rp.routename)
SELECT * FROM e

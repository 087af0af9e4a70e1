-- Key-value messages with k2 = 'v2', renamed, k3 dropped and k1 upper-cased.
WITH kv AS (SELECT CASE WHEN json_type(v, '$."k1"') = 'VARCHAR' THEN json_extract_string(v, '$."k1"') WHEN json_type(v, '$."k1"') <> 'NULL' THEN json_extract(v, '$."k1"')::VARCHAR END AS "k1", CASE WHEN json_type(v, '$."k2"') = 'VARCHAR' THEN json_extract_string(v, '$."k2"') WHEN json_type(v, '$."k2"') <> 'NULL' THEN json_extract(v, '$."k2"')::VARCHAR END AS "k2", CASE WHEN json_type(v, '$."k3"') = 'VARCHAR' THEN json_extract_string(v, '$."k3"') WHEN json_type(v, '$."k3"') <> 'NULL' THEN json_extract(v, '$."k3"')::VARCHAR END AS "k3", CASE WHEN json_type(v, '$."k4"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."k4"') AS INTEGER) END AS "k4", CASE WHEN json_type(v, '$."k5"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."k5"') AS DOUBLE)::FLOAT END AS "k5" FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS v0 FROM feed_messages WHERE topic = 'kv.demo')))
SELECT k1, k2 AS k2new, k4, k5, upper(k1) AS k1added FROM kv WHERE k2 = 'v2'

-- Both raw count topics decoded and normalised to the six shared columns.
SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, regexp_replace(regexp_replace(cosit, '[()^="$]', '', 'g'), '^0+', '') AS cosit, lane_description, direction_description, volume, avg_speed FROM (SELECT CASE WHEN json_type(v, '$."date"') = 'VARCHAR' THEN json_extract_string(v, '$."date"') WHEN json_type(v, '$."date"') <> 'NULL' THEN json_extract(v, '$."date"')::VARCHAR END AS "date", CASE WHEN json_type(v, '$."cosit"') = 'VARCHAR' THEN json_extract_string(v, '$."cosit"') WHEN json_type(v, '$."cosit"') <> 'NULL' THEN json_extract(v, '$."cosit"')::VARCHAR END AS "cosit", CASE WHEN json_type(v, '$."lane_number"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."lane_number"') AS INTEGER) END AS "lane_number", CASE WHEN json_type(v, '$."lane_description"') = 'VARCHAR' THEN json_extract_string(v, '$."lane_description"') WHEN json_type(v, '$."lane_description"') <> 'NULL' THEN json_extract(v, '$."lane_description"')::VARCHAR END AS "lane_description", CASE WHEN json_type(v, '$."lane_direction"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."lane_direction"') AS INTEGER) END AS "lane_direction", CASE WHEN json_type(v, '$."direction_description"') = 'VARCHAR' THEN json_extract_string(v, '$."direction_description"') WHEN json_type(v, '$."direction_description"') <> 'NULL' THEN json_extract(v, '$."direction_description"')::VARCHAR END AS "direction_description", CASE WHEN json_type(v, '$."volume"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."volume"') AS INTEGER) END AS "volume", CASE WHEN json_type(v, '$."flags"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."flags"') AS INTEGER) END AS "flags", CASE WHEN json_type(v, '$."flag_text"') = 'VARCHAR' THEN json_extract_string(v, '$."flag_text"') WHEN json_type(v, '$."flag_text"') <> 'NULL' THEN json_extract(v, '$."flag_text"')::VARCHAR END AS "flag_text", CASE WHEN json_type(v, '$."avg_speed"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."avg_speed"') AS DOUBLE)::FLOAT END AS "avg_speed", CASE WHEN json_type(v, '$."pmlhgv"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."pmlhgv"') AS INTEGER) END AS "pmlhgv", CASE WHEN json_type(v, '$."class1vol"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class1vol"') AS INTEGER) END AS "class1vol", CASE WHEN json_type(v, '$."class2vol"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class2vol"') AS INTEGER) END AS "class2vol", CASE WHEN json_type(v, '$."class3vol"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class3vol"') AS INTEGER) END AS "class3vol", CASE WHEN json_type(v, '$."class4vol"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class4vol"') AS INTEGER) END AS "class4vol", CASE WHEN json_type(v, '$."class5vol"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class5vol"') AS INTEGER) END AS "class5vol", CASE WHEN json_type(v, '$."class6vol"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class6vol"') AS INTEGER) END AS "class6vol" FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS v0 FROM feed_messages WHERE topic = 'counts.counter'))) UNION ALL SELECT CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?') THEN TRY_CAST(replace(regexp_replace(date, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS date, replace(regexp_replace(cosit, '[()^="$]', '', 'g'), 'MAC09000', '') AS cosit, CASE lane_description WHEN 'Channel 1' THEN 'SB_1' WHEN 'Channel 2' THEN 'SB_2' ELSE 'Others' END AS lane_description, direction_description, volume, avg_speed FROM (SELECT CASE WHEN json_type(v, '$."date"') = 'VARCHAR' THEN json_extract_string(v, '$."date"') WHEN json_type(v, '$."date"') <> 'NULL' THEN json_extract(v, '$."date"')::VARCHAR END AS "date", CASE WHEN json_type(v, '$."cosit"') = 'VARCHAR' THEN json_extract_string(v, '$."cosit"') WHEN json_type(v, '$."cosit"') <> 'NULL' THEN json_extract(v, '$."cosit"')::VARCHAR END AS "cosit", CASE WHEN json_type(v, '$."lane_number"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."lane_number"') AS INTEGER) END AS "lane_number", CASE WHEN json_type(v, '$."lane_description"') = 'VARCHAR' THEN json_extract_string(v, '$."lane_description"') WHEN json_type(v, '$."lane_description"') <> 'NULL' THEN json_extract(v, '$."lane_description"')::VARCHAR END AS "lane_description", CASE WHEN json_type(v, '$."lane_direction"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."lane_direction"') AS INTEGER) END AS "lane_direction", CASE WHEN json_type(v, '$."direction_description"') = 'VARCHAR' THEN json_extract_string(v, '$."direction_description"') WHEN json_type(v, '$."direction_description"') <> 'NULL' THEN json_extract(v, '$."direction_description"')::VARCHAR END AS "direction_description", CASE WHEN json_type(v, '$."volume"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."volume"') AS INTEGER) END AS "volume", CASE WHEN json_type(v, '$."flags"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."flags"') AS INTEGER) END AS "flags", CASE WHEN json_type(v, '$."flag_text"') = 'VARCHAR' THEN json_extract_string(v, '$."flag_text"') WHEN json_type(v, '$."flag_text"') <> 'NULL' THEN json_extract(v, '$."flag_text"')::VARCHAR END AS "flag_text", CASE WHEN json_type(v, '$."avg_speed"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."avg_speed"') AS DOUBLE)::FLOAT END AS "avg_speed", CASE WHEN json_type(v, '$."pmlhgv"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."pmlhgv"') AS INTEGER) END AS "pmlhgv" FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS v0 FROM feed_messages WHERE topic = 'counts.device')))

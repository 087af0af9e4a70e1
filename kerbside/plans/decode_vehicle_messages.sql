-- Live passage messages decoded under the passage schema.
SELECT CASE WHEN json_type(v, '$."site_id"') = 'VARCHAR' THEN json_extract_string(v, '$."site_id"') WHEN json_type(v, '$."site_id"') <> 'NULL' THEN json_extract(v, '$."site_id"')::VARCHAR END AS "site_id", CASE WHEN json_type(v, '$."date"') = 'VARCHAR' THEN json_extract_string(v, '$."date"') WHEN json_type(v, '$."date"') <> 'NULL' THEN json_extract(v, '$."date"')::VARCHAR END AS "date", CASE WHEN json_type(v, '$."lane"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."lane"') AS INTEGER) END AS "lane", CASE WHEN json_type(v, '$."lane_name"') = 'VARCHAR' THEN json_extract_string(v, '$."lane_name"') WHEN json_type(v, '$."lane_name"') <> 'NULL' THEN json_extract(v, '$."lane_name"')::VARCHAR END AS "lane_name", CASE WHEN json_type(v, '$."direction"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."direction"') AS INTEGER) END AS "direction", CASE WHEN json_type(v, '$."direction_name"') = 'VARCHAR' THEN json_extract_string(v, '$."direction_name"') WHEN json_type(v, '$."direction_name"') <> 'NULL' THEN json_extract(v, '$."direction_name"')::VARCHAR END AS "direction_name", CASE WHEN json_type(v, '$."reverse"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."reverse"') AS INTEGER) END AS "reverse", CASE WHEN json_type(v, '$."class_scheme"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class_scheme"') AS INTEGER) END AS "class_scheme", CASE WHEN json_type(v, '$."class"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."class"') AS INTEGER) END AS "class", CASE WHEN json_type(v, '$."class_name"') = 'VARCHAR' THEN json_extract_string(v, '$."class_name"') WHEN json_type(v, '$."class_name"') <> 'NULL' THEN json_extract(v, '$."class_name"')::VARCHAR END AS "class_name", CASE WHEN json_type(v, '$."length"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."length"') AS DOUBLE)::FLOAT END AS "length", CASE WHEN json_type(v, '$."headway"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."headway"') AS DOUBLE)::FLOAT END AS "headway", CASE WHEN json_type(v, '$."gap"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."gap"') AS DOUBLE)::FLOAT END AS "gap", CASE WHEN json_type(v, '$."speed"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."speed"') AS DOUBLE)::FLOAT END AS "speed", CASE WHEN json_type(v, '$."weight"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."weight"') AS DOUBLE)::FLOAT END AS "weight", CASE WHEN json_type(v, '$."vehicle_id"') = 'VARCHAR' THEN json_extract_string(v, '$."vehicle_id"') WHEN json_type(v, '$."vehicle_id"') <> 'NULL' THEN json_extract(v, '$."vehicle_id"')::VARCHAR END AS "vehicle_id", CASE WHEN json_type(v, '$."flags"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."flags"') AS INTEGER) END AS "flags", CASE WHEN json_type(v, '$."flag_text"') = 'VARCHAR' THEN json_extract_string(v, '$."flag_text"') WHEN json_type(v, '$."flag_text"') <> 'NULL' THEN json_extract(v, '$."flag_text"')::VARCHAR END AS "flag_text", CASE WHEN json_type(v, '$."num_axles"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."num_axles"') AS INTEGER) END AS "num_axles", CASE WHEN json_type(v, '$."axle_weights"') = 'VARCHAR' THEN json_extract_string(v, '$."axle_weights"') WHEN json_type(v, '$."axle_weights"') <> 'NULL' THEN json_extract(v, '$."axle_weights"')::VARCHAR END AS "axle_weights", CASE WHEN json_type(v, '$."axle_spacings"') = 'VARCHAR' THEN json_extract_string(v, '$."axle_spacings"') WHEN json_type(v, '$."axle_spacings"') <> 'NULL' THEN json_extract(v, '$."axle_spacings"')::VARCHAR END AS "axle_spacings" FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS v0 FROM feed_messages WHERE topic = 'pvr.live'))

-- Exported passage messages decoded by display header and renamed to column names.
SELECT CASE WHEN json_type(v, '$."Site ID"') = 'VARCHAR' THEN json_extract_string(v, '$."Site ID"') WHEN json_type(v, '$."Site ID"') <> 'NULL' THEN json_extract(v, '$."Site ID"')::VARCHAR END AS "site_id", CASE WHEN json_type(v, '$."Date"') = 'VARCHAR' THEN json_extract_string(v, '$."Date"') WHEN json_type(v, '$."Date"') <> 'NULL' THEN json_extract(v, '$."Date"')::VARCHAR END AS "date", CASE WHEN json_type(v, '$."Lane"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Lane"') AS INTEGER) END AS "lane", CASE WHEN json_type(v, '$."Lane Name"') = 'VARCHAR' THEN json_extract_string(v, '$."Lane Name"') WHEN json_type(v, '$."Lane Name"') <> 'NULL' THEN json_extract(v, '$."Lane Name"')::VARCHAR END AS "lane_name", CASE WHEN json_type(v, '$."Direction"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Direction"') AS INTEGER) END AS "direction", CASE WHEN json_type(v, '$."Direction Name"') = 'VARCHAR' THEN json_extract_string(v, '$."Direction Name"') WHEN json_type(v, '$."Direction Name"') <> 'NULL' THEN json_extract(v, '$."Direction Name"')::VARCHAR END AS "direction_name", CASE WHEN json_type(v, '$."Reverse"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Reverse"') AS INTEGER) END AS "reverse", CASE WHEN json_type(v, '$."Class Scheme"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Class Scheme"') AS INTEGER) END AS "class_scheme", CASE WHEN json_type(v, '$."Class"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Class"') AS INTEGER) END AS "class", CASE WHEN json_type(v, '$."Class Name"') = 'VARCHAR' THEN json_extract_string(v, '$."Class Name"') WHEN json_type(v, '$."Class Name"') <> 'NULL' THEN json_extract(v, '$."Class Name"')::VARCHAR END AS "class_name", CASE WHEN json_type(v, '$."Length (m)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."Length (m)"') AS DOUBLE)::FLOAT END AS "length", CASE WHEN json_type(v, '$."Headway (s)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."Headway (s)"') AS DOUBLE)::FLOAT END AS "headway", CASE WHEN json_type(v, '$."Gap (s)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."Gap (s)"') AS DOUBLE)::FLOAT END AS "gap", CASE WHEN json_type(v, '$."Speed (mph)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."Speed (mph)"') AS DOUBLE)::FLOAT END AS "speed", CASE WHEN json_type(v, '$."Weight (tonnes)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."Weight (tonnes)"') AS DOUBLE)::FLOAT END AS "weight", CASE WHEN json_type(v, '$."Vehicle Id"') = 'VARCHAR' THEN json_extract_string(v, '$."Vehicle Id"') WHEN json_type(v, '$."Vehicle Id"') <> 'NULL' THEN json_extract(v, '$."Vehicle Id"')::VARCHAR END AS "vehicle_id", CASE WHEN json_type(v, '$."Flags"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Flags"') AS INTEGER) END AS "flags", CASE WHEN json_type(v, '$."Flag Text"') = 'VARCHAR' THEN json_extract_string(v, '$."Flag Text"') WHEN json_type(v, '$."Flag Text"') <> 'NULL' THEN json_extract(v, '$."Flag Text"')::VARCHAR END AS "flag_text", CASE WHEN json_type(v, '$."Num Axles"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$."Num Axles"') AS INTEGER) END AS "num_axles", CASE WHEN json_type(v, '$."Axle Weights (tonnes)..."') = 'VARCHAR' THEN json_extract_string(v, '$."Axle Weights (tonnes)..."') WHEN json_type(v, '$."Axle Weights (tonnes)..."') <> 'NULL' THEN json_extract(v, '$."Axle Weights (tonnes)..."')::VARCHAR END AS "axle_weights", CASE WHEN json_type(v, '$."Axle Spacings (m)..."') = 'VARCHAR' THEN json_extract_string(v, '$."Axle Spacings (m)..."') WHEN json_type(v, '$."Axle Spacings (m)..."') <> 'NULL' THEN json_extract(v, '$."Axle Spacings (m)..."')::VARCHAR END AS "axle_spacings" FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS v0 FROM feed_messages WHERE topic = 'pvr.export'))

WITH r AS (SELECT trim(mode_s_code_hex, ' ') AS a, mfr_mdl_code, type_aircraft FROM registry),
held AS (SELECT a, count(*) AS n FROM r WHERE a IS NOT NULL AND a <> '' GROUP BY a)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE a IS NULL OR a = '') AS null_address,
       count(*) FILTER (WHERE a <> '' AND NOT regexp_full_match(a, '[0-9A-F]{6}')) AS invalid_address,
       count(*) FILTER (WHERE a IN (SELECT a FROM held WHERE n > 1)) AS shared_address_rows,
       count(*) FILTER (WHERE mfr_mdl_code IS NULL) AS null_code,
       count(*) FILTER (WHERE mfr_mdl_code IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM aircraft_catalog c WHERE c.code = r.mfr_mdl_code)) AS unknown_code,
       count(*) FILTER (WHERE type_aircraft IS NULL
                          OR type_aircraft NOT IN ('1', '2', '3', '4', '5', '6', '7', '8', '9')) AS other_type
FROM r

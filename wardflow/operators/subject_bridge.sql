-- One row per subject row with its hashed id and location parts.
SELECT
    md5(COALESCE("ID", '_dbt_utils_surrogate_key_null_')) AS id,
    "ID" AS subjects_id,
    json_extract_string(location, '$.Ward') AS ward_name,
    json_extract_string(location, '$.Block') AS block_name,
    json_extract_string(location, '$.District') AS district_name,
    json_extract_string(location, '$."Gram Panchayat"') AS gp_name
FROM subjects

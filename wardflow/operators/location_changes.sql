-- One row per distinct location: earliest creation, latest modification.
WITH parts AS (
    SELECT
        json_extract_string(location, '$.Ward') AS ward_name,
        json_extract_string(location, '$.Block') AS block_name,
        json_extract_string(location, '$.District') AS district_name,
        json_extract_string(location, '$."Gram Panchayat"') AS gp_name,
        TRY_CAST(json_extract_string(audit, '$."Created at"') AS TIMESTAMP) AS created,
        TRY_CAST(last_modified_at AS TIMESTAMP) AS modified
    FROM subjects
),
grouped AS (
    SELECT ward_name, block_name, district_name, gp_name,
           MIN(created) AS src_created_timestamp, MAX(modified) AS src_last_modified_at
    FROM parts
    GROUP BY ward_name, block_name, district_name, gp_name
)
SELECT
    md5(concat_ws('-',
        COALESCE(ward_name, '_dbt_utils_surrogate_key_null_'),
        COALESCE(block_name, '_dbt_utils_surrogate_key_null_'),
        COALESCE(district_name, '_dbt_utils_surrogate_key_null_'),
        COALESCE(gp_name, '_dbt_utils_surrogate_key_null_'))) AS location_id,
    ward_name, block_name, district_name, gp_name,
    src_created_timestamp, src_last_modified_at,
    CASE WHEN src_last_modified_at = src_created_timestamp THEN 'C'
         WHEN src_last_modified_at > src_created_timestamp THEN 'U'
         ELSE 'NA' END AS op_type
FROM grouped

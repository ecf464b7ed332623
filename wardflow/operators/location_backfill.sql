-- The published location dimension with this run's locations appended again.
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
),
dim AS (
SELECT md5(concat_ws('-',
        COALESCE(ward_name, '_dbt_utils_surrogate_key_null_'), COALESCE(block_name, '_dbt_utils_surrogate_key_null_'),
        COALESCE(district_name, '_dbt_utils_surrogate_key_null_'), COALESCE(gp_name, '_dbt_utils_surrogate_key_null_'))) AS location_sk,
    district_name AS district, block_name AS block, gp_name AS gram_panchayat, ward_name AS ward,
    TIMESTAMP '2025-01-01 00:00:00' AS create_db_timestamp, 'wardflow-run' AS create_audit_id,
    TIMESTAMP '2025-01-01 00:00:00' AS last_updated_timestamp, 'wardflow-run' AS update_audit_id
FROM grouped
)
SELECT * FROM dim UNION ALL SELECT * FROM dim

-- Distinct form types with hashed keys and the default run's audit columns.
SELECT
    md5(COALESCE("Encounter_type", '_dbt_utils_surrogate_key_null_')) AS activity_id,
    "Encounter_type" AS activity_type,
    TIMESTAMP '2025-01-01 00:00:00' AS create_db_timestamp,
    'wardflow-run' AS create_audit_id,
    1 AS is_active
FROM (SELECT DISTINCT "Encounter_type" FROM encounters)

-- Log-book day counts outside 0-31.
WITH normalized AS (
    SELECT
        "ID" AS id, audit,
        json_extract_string(audit, '$."Created by"') AS username,
        "Voided" AS voided, "Subject_ID" AS subject_id, "External_ID" AS external_id,
        "Subject_type" AS subject_type, observations, "Encounter_type" AS encounter_type,
        "Cancel_location" AS cancel_location,
        TRY_CAST("Cancel_date_time" AS TIMESTAMP) AS cancel_date_time,
        TRY_CAST(last_modified_at AS TIMESTAMP) AS last_modified_at,
        "Encounter_location" AS encounter_location,
        TRY_CAST("Max_scheduled_date" AS TIMESTAMP) AS max_scheduled_date,
        "cancelObservations" AS cancel_observations,
        TRY_CAST("Encounter_date_time" AS TIMESTAMP) AS encounter_date_time,
        "Subject_external_ID" AS subject_external_id,
        TRY_CAST("Earliest_scheduled_date" AS TIMESTAMP) AS earliest_scheduled_date,
        CASE WHEN TRY_CAST(last_modified_at AS TIMESTAMP) = TRY_CAST(json_extract_string(audit, '$."Created at"') AS TIMESTAMP) THEN 'C'
             WHEN TRY_CAST(last_modified_at AS TIMESTAMP) > TRY_CAST(json_extract_string(audit, '$."Created at"') AS TIMESTAMP) THEN 'U'
             ELSE 'NA' END AS op_type,
        CASE
            WHEN observations IS NULL OR regexp_matches(observations, '^\s*\{\s*\}\s*$') THEN NULL
            WHEN "Encounter_type" = 'WIMC meeting' THEN TRY_CAST(json_extract_string(observations, '$."Date of WIMC meeting"') AS DATE)
            WHEN "Encounter_type" = 'Jal Chaupal' THEN TRY_CAST(json_extract_string(observations, '$."Date of jal chaupal"') AS DATE)
            WHEN "Encounter_type" = 'Water Quality testing' THEN TRY_CAST(json_extract_string(observations, '$."Date of testing"') AS DATE)
            WHEN "Encounter_type" = 'Tank Cleaning' THEN TRY_CAST(json_extract_string(observations, '$."Date of tank cleaning"') AS DATE)
            WHEN "Encounter_type" = 'Log book record'
                 AND TRY_CAST(json_extract_string(observations, '$."Reporting Year"') AS INTEGER) BETWEEN 1 AND 9999
            THEN make_date(
                TRY_CAST(json_extract_string(observations, '$."Reporting Year"') AS INTEGER),
                COALESCE(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                       json_extract_string(observations, '$."Reporting month"')), 1),
                1)
        END AS meeting_date
    FROM encounters
),
keyed AS (
    SELECT n.*,
        COALESCE((SELECT json_group_object(e.key, e.value) FROM (SELECT * FROM json_each(n.observations) ORDER BY key) e),
                 n.observations) AS obs_key
    FROM normalized n
),
dedup AS (
    SELECT id, audit, username, voided, subject_id, external_id, subject_type, observations, encounter_type, cancel_location, cancel_date_time, last_modified_at, encounter_location, max_scheduled_date, cancel_observations, encounter_date_time, subject_external_id, earliest_scheduled_date, op_type, meeting_date, 1 AS row_number
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY username, voided, external_id, subject_type, obs_key, encounter_type, cancel_location, cancel_date_time, encounter_location, max_scheduled_date, cancel_observations, encounter_date_time, subject_external_id, earliest_scheduled_date, op_type, meeting_date
                                     ORDER BY last_modified_at DESC NULLS FIRST, id ASC) AS rn
        FROM keyed
    ) WHERE rn = 1
),
bridge AS (
    SELECT "ID" AS subjects_id,
        json_extract_string(location, '$.Ward') AS ward_name,
        json_extract_string(location, '$.Block') AS block_name,
        json_extract_string(location, '$.District') AS district_name,
        json_extract_string(location, '$."Gram Panchayat"') AS gp_name
    FROM subjects
),
base AS (
    SELECT d.*, b.ward_name, b.block_name, b.district_name, b.gp_name
    FROM dedup d
    JOIN subjects s ON d.subject_id = s."ID"
    JOIN bridge b ON s."ID" = b.subjects_id
    WHERE d.observations IS NOT NULL AND NOT regexp_matches(d.observations, '^\s*\{\s*\}\s*$')
),
logs AS (
    SELECT meeting_date,
        TRY_CAST(json_extract_string(observations, '$."Reporting Year"') AS INTEGER) AS reporting_year,
        json_extract_string(observations, '$."Reporting month"') AS reporting_month,
        ward_name,
        TRY_CAST(json_extract_string(audit, '$."Created at"') AS TIMESTAMP) AS created_at_timestamp,
        block_name, district_name, gp_name, username,
        TRY_CAST(json_extract_string(observations, '$."For how many days was water not supplied in the ward"') AS INTEGER) AS days_no_water,
        json_extract_string(observations, '$."What were the reasons for not supplying water"') AS reasons_no_water
    FROM base
    WHERE encounter_type = 'Log book record'
),
sized AS (
    SELECT *,
        CASE
            WHEN reporting_month = 'Feb' THEN
                CASE WHEN (reporting_year % 4 = 0 AND reporting_year % 100 <> 0) OR reporting_year % 400 = 0 THEN 29 ELSE 28 END
            WHEN reporting_month IN ('Jan','Mar','May','Jul','Aug','Oct','Dec') THEN 31
            WHEN reporting_month IN ('Apr','Jun','Sep','Nov') THEN 30
        END AS total_days_in_month
    FROM logs
),
supply AS (
SELECT meeting_date, reporting_year, reporting_month, ward_name, created_at_timestamp, block_name,
    district_name, gp_name, username, days_no_water, reasons_no_water, total_days_in_month,
    total_days_in_month - COALESCE(days_no_water, 0) AS days_with_water,
    CASE WHEN total_days_in_month - COALESCE(days_no_water, 0) >= 27 THEN 'Yes' ELSE 'No' END AS met_27_days_goal
FROM sized
),
counts AS (
    SELECT 'supply_log_fact' AS table_name, 'days_no_water' AS column_name, 'range:0-31' AS rule,
        COUNT(*) FILTER (WHERE days_no_water < 0 OR days_no_water > 31) AS failures FROM supply
    UNION ALL
    SELECT 'supply_log_fact', 'days_with_water', 'range:0-31',
        COUNT(*) FILTER (WHERE days_with_water < 0 OR days_with_water > 31) FROM supply
)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM counts

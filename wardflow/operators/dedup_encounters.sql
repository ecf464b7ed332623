-- Latest submission per content key (observations compared as JSON values).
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
)
SELECT * FROM dedup

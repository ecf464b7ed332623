-- Typed subject registrations with author and change type.
SELECT
    "ID" AS id, audit,
    json_extract_string(audit, '$."Created by"') AS username,
    "Groups" AS groups, "Voided" AS voided, location, relatives, catchments, encounters,
    enrolments, "External_ID" AS external_id, "Subject_type" AS subject_type, observations,
    TRY_CAST(last_modified_at AS TIMESTAMP) AS last_modified_at,
    TRY_CAST("Registration_date" AS TIMESTAMP) AS registration_date,
    CASE WHEN TRY_CAST(last_modified_at AS TIMESTAMP) = TRY_CAST(json_extract_string(audit, '$."Created at"') AS TIMESTAMP) THEN 'C'
         WHEN TRY_CAST(last_modified_at AS TIMESTAMP) > TRY_CAST(json_extract_string(audit, '$."Created at"') AS TIMESTAMP) THEN 'U'
         ELSE 'NA' END AS op_type
FROM subjects

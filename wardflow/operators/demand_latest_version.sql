-- Latest loaded version of each demand document and how many versions were loaded.
WITH docs AS (
    SELECT json_extract_string(data, '$.id') AS demandid,
           json_extract_string(data, '$.tenantId') AS tenantid,
           json_extract_string(data, '$.consumerCode') AS consumercode,
           json_extract_string(data, '$.status') AS status,
           TRY_CAST(json_extract_string(data, '$.auditDetails.lastModifiedTime') AS BIGINT) AS lmt,
           load_id, loaded_at
    FROM demands
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY demandid ORDER BY lmt DESC NULLS LAST,
                                 loaded_at DESC NULLS LAST, load_id ASC) AS rn,
           COUNT(*) OVER (PARTITION BY demandid) AS versions
    FROM docs WHERE demandid IS NOT NULL
)
SELECT demandid, tenantid, consumercode, status, make_timestamp(lmt * 1000) AS lastmodified,
       versions, load_id, loaded_at
FROM ranked WHERE rn = 1

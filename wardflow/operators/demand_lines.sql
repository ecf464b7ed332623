-- One row per demand detail; period dates are UTC calendar dates, not rounded.
WITH lines AS (
    SELECT data, unnest(from_json(json_extract_string(data, '$.demandDetails'), '[{"id":"VARCHAR","taxAmount":"VARCHAR"}]')) AS d
    FROM demands
)
SELECT
    json_extract_string(data, '$.tenantId') AS tenantid,
    json_extract_string(data, '$.id') AS demandid,
    json_extract_string(data, '$.status') AS demandstatus,
    json_extract_string(data, '$.consumerCode') AS consumercode,
    CAST(make_timestamp(TRY_CAST(json_extract_string(data, '$.taxPeriodTo') AS BIGINT) * 1000) AS DATE) AS demandtodate,
    CAST(make_timestamp(TRY_CAST(json_extract_string(data, '$.taxPeriodFrom') AS BIGINT) * 1000) AS DATE) AS demandfromdate,
    CAST(make_timestamp(TRY_CAST(json_extract_string(data, '$.auditDetails.lastModifiedTime') AS BIGINT) * 1000) AS DATE) AS lastmodifiedate,
    d.id AS demanddetailid,
    TRY_CAST(d.taxAmount AS DECIMAL(24,4)) AS demandamount
FROM lines

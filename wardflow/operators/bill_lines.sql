-- One row per bill detail of every loaded bill row.
WITH docs AS (
    SELECT data, json_extract_string(data, '$.billDetails') AS details FROM bills
),
lines AS (
    SELECT data, unnest(from_json(details, '[{"id":"VARCHAR","demandId":"VARCHAR","amount":"VARCHAR","fromPeriod":"VARCHAR","toPeriod":"VARCHAR"}]')) AS d
    FROM docs
)
SELECT
    json_extract_string(data, '$.tenantId') AS tenantid,
    json_extract_string(data, '$.consumerCode') AS consumercode,
    d.demandId AS demandid,
    json_extract_string(data, '$.id') AS billid,
    d.id AS billdetailid,
    json_extract_string(data, '$.billNumber') AS billnumber,
    make_timestamp(CAST(floor((TRY_CAST(json_extract_string(data, '$.billDate') AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS billdate,
    TRY_CAST(json_extract_string(data, '$.totalAmount') AS DECIMAL(24,4)) AS totalbillamount,
    json_extract_string(data, '$.mobileNumber') AS mobilenumber,
    TRY_CAST(d.amount AS DECIMAL(24,4)) AS billamount,
    make_timestamp(CAST(floor((TRY_CAST(d.toPeriod AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS billtoperiod,
    make_timestamp(CAST(floor((TRY_CAST(d.fromPeriod AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS billfromperiod
FROM lines

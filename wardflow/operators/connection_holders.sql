-- One row per connection holder; missing balances become 0.
WITH lines AS (
    SELECT data, unnest(from_json(json_extract_string(data, '$.connectionHolders'),
        '[{"uuid":"VARCHAR","name":"VARCHAR","gender":"VARCHAR","mobileNumber":"VARCHAR"}]')) AS h
    FROM water_connections
)
SELECT
    json_extract_string(data, '$.id') AS id,
    json_extract_string(data, '$.status') AS status,
    json_extract_string(data, '$.tenantId') AS tenantid,
    json_extract_string(data, '$.propertyId') AS propertyid,
    json_extract_string(data, '$.connectionNo') AS connectionno,
    json_extract_string(data, '$.connectionType') AS connectiontype,
    json_extract_string(data, '$.applicationNo') AS applicationno,
    COALESCE(TRY_CAST(json_extract_string(data, '$.advance') AS DECIMAL(24,4)), 0) AS advance,
    COALESCE(TRY_CAST(json_extract_string(data, '$.arrears') AS DECIMAL(24,4)), 0) AS arrears,
    COALESCE(TRY_CAST(json_extract_string(data, '$.penalty') AS DECIMAL(24,4)), 0) AS penalty,
    h.uuid AS connectionholderuuid,
    h.name AS connectionholdername,
    h.gender AS connectionholdergender,
    h.mobileNumber AS connectionholdermobilenumber
FROM lines

-- Demands that no bill detail refers to, with the amount of their kept version.
WITH
docs AS (
    SELECT json_extract_string(data, '$.id') AS demandid, load_id, loaded_at,
        json_extract_string(data, '$.tenantId') AS tenantid,
        json_extract_string(data, '$.consumerCode') AS consumercode,
        CAST(make_timestamp(TRY_CAST(json_extract_string(data, '$.taxPeriodTo') AS BIGINT) * 1000) AS DATE) AS demandtodate,
        TRY_CAST(json_extract_string(data, '$.auditDetails.lastModifiedTime') AS BIGINT) AS lmt,
        json_extract_string(data, '$.demandDetails') AS details
    FROM demands
),
kept AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY demandid ORDER BY lmt DESC NULLS LAST,
            loaded_at DESC NULLS LAST, load_id ASC) AS rn
        FROM docs WHERE demandid IS NOT NULL
    ) WHERE rn = 1
),
kept_lines AS (
    SELECT demandid, unnest(from_json(details, '[{"id":"VARCHAR","taxAmount":"VARCHAR"}]')) AS d FROM kept
),
per_detail AS (
    SELECT demandid, d.id AS detail_id, MIN(TRY_CAST(d.taxAmount AS DECIMAL(24,4))) AS amount
    FROM kept_lines GROUP BY ALL
),
amounts AS (
    SELECT demandid, SUM(amount) AS demand_amount FROM per_detail GROUP BY demandid
),
demand_side AS (
    SELECT k.demandid, k.tenantid, k.consumercode, k.demandtodate, a.demand_amount
    FROM kept k LEFT JOIN amounts a ON k.demandid = a.demandid
),
bill_lines AS (
    SELECT load_id, loaded_at, d.id AS billdetailid, d.demandId AS demandid,
        TRY_CAST(d.amount AS DECIMAL(24,4)) AS billamount
    FROM (SELECT load_id, loaded_at, unnest(from_json(json_extract_string(data, '$.billDetails'),
          '[{"id":"VARCHAR","demandId":"VARCHAR","amount":"VARCHAR"}]')) AS d FROM bills)
)
SELECT s.demandid, s.tenantid, s.consumercode, s.demandtodate, s.demand_amount
FROM demand_side s
WHERE EXISTS (SELECT 1 FROM docs d WHERE d.demandid = s.demandid
              AND len(from_json(d.details, '[{"id":"VARCHAR"}]')) > 0)
  AND NOT EXISTS (SELECT 1 FROM bill_lines b WHERE b.demandid = s.demandid)

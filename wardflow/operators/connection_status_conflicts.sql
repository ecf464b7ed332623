-- Connection numbers listed with more than one status.
WITH docs AS (
    SELECT json_extract_string(data, '$.connectionNo') AS connectionno,
           json_extract_string(data, '$.status') AS status
    FROM water_connections
)
SELECT connectionno, list_sort(list_distinct(list(status))) AS statuses, COUNT(*) AS records
FROM docs
WHERE connectionno IS NOT NULL
GROUP BY connectionno
HAVING COUNT(DISTINCT status) > 1

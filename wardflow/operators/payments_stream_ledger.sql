-- The stream's final result: the paid side of the monthly ledger.
WITH payment_lines AS (
    SELECT json_extract_string(data, '$.tenantId') AS tenantid,
        TRY_CAST(json_extract_string(data, '$.totalAmountPaid') AS DECIMAL(24,4)) AS totalpaymentpaid,
        make_timestamp(CAST(floor((TRY_CAST(json_extract_string(data, '$.transactionDate') AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS paymentdate,
        d.bill.consumerCode AS consumercode
    FROM (SELECT data, unnest(from_json(json_extract_string(data, '$.paymentDetails'),
          '[{"id":"VARCHAR","bill":{"billNumber":"VARCHAR","consumerCode":"VARCHAR"}}]')) AS d FROM payments)
)
SELECT consumercode, tenantid, strftime(paymentdate - INTERVAL 1 MONTH, '%B') AS reporting_month,
    CAST(year(paymentdate - INTERVAL 1 MONTH) AS INTEGER) AS reporting_year,
    MIN(CAST(paymentdate - INTERVAL 1 MONTH AS DATE)) AS meeting_date, SUM(totalpaymentpaid) AS amount_paid
FROM payment_lines GROUP BY ALL

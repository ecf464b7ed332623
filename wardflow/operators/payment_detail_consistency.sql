-- Payments with several details, or whose header total differs from their details.
WITH payment_lines AS (
    SELECT json_extract_string(data, '$.id') AS paymentid,
        json_extract_string(data, '$.tenantId') AS tenantid,
        TRY_CAST(json_extract_string(data, '$.totalAmountPaid') AS DECIMAL(24,4)) AS totalpaymentpaid,
        make_timestamp(CAST(floor((TRY_CAST(json_extract_string(data, '$.transactionDate') AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS paymentdate,
        d.id AS paymentdetailid, d.billId AS billid, d.bill.consumerCode AS consumercode,
        TRY_CAST(d.totalAmountPaid AS DECIMAL(24,4)) AS totalpaymentdetailpaid
    FROM (SELECT data, unnest(from_json(json_extract_string(data, '$.paymentDetails'),
          '[{"id":"VARCHAR","billId":"VARCHAR","totalAmountPaid":"VARCHAR","bill":{"billNumber":"VARCHAR","consumerCode":"VARCHAR"}}]')) AS d FROM payments)
),
per_detail AS (
    SELECT paymentid, paymentdetailid, MAX(tenantid) AS tenantid, MAX(totalpaymentpaid) AS header_paid,
        MAX(totalpaymentdetailpaid) AS detail_paid
    FROM payment_lines GROUP BY paymentid, paymentdetailid
),
per_payment AS (
    SELECT paymentid, MAX(tenantid) AS tenantid, COUNT(DISTINCT paymentdetailid) AS details,
        MAX(header_paid) AS header_paid, SUM(detail_paid) AS details_paid
    FROM per_detail GROUP BY paymentid
)
SELECT paymentid, tenantid, details, header_paid, details_paid, header_paid * (details - 1) AS ledger_overcount
FROM per_payment WHERE details > 1 OR header_paid IS DISTINCT FROM details_paid

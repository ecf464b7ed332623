-- One row per payment detail; header totals repeat on each detail.
WITH lines AS (
    SELECT data, unnest(from_json(json_extract_string(data, '$.paymentDetails'),
        '[{"id":"VARCHAR","billId":"VARCHAR","receiptNumber":"VARCHAR","receiptDate":"VARCHAR","totalDue":"VARCHAR","totalAmountPaid":"VARCHAR","bill":{"billNumber":"VARCHAR","consumerCode":"VARCHAR"}}]')) AS d
    FROM payments
)
SELECT
    json_extract_string(data, '$.id') AS paymentid,
    json_extract_string(data, '$.tenantId') AS tenantid,
    TRY_CAST(json_extract_string(data, '$.totalDue') AS DECIMAL(24,4)) AS totalpaymentdue,
    TRY_CAST(json_extract_string(data, '$.totalAmountPaid') AS DECIMAL(24,4)) AS totalpaymentpaid,
    make_timestamp(CAST(floor((TRY_CAST(json_extract_string(data, '$.transactionDate') AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS paymentdate,
    make_timestamp(CAST(floor((TRY_CAST(json_extract_string(data, '$.auditDetails.lastModifiedTime') AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS lastmodifiedate,
    json_extract_string(data, '$.transactionNumber') AS paymenttxnnumber,
    json_extract_string(data, '$.mobileNumber') AS mobilenumber,
    json_extract_string(data, '$.payerId') AS payerid,
    TRY_CAST(d.totalDue AS DECIMAL(24,4)) AS totalpaymentdetaildue,
    TRY_CAST(d.totalAmountPaid AS DECIMAL(24,4)) AS totalpaymentdetailpaid,
    d.id AS paymentdetailid,
    d.billId AS billid,
    d.bill.billNumber AS billnumber,
    d.bill.consumerCode AS consumercode,
    d.receiptNumber AS receiptnumber,
    make_timestamp(CAST(floor((TRY_CAST(d.receiptDate AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS receiptdate
FROM lines

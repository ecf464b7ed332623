-- Per payment detail and bill line: days from the end of the billed period to payment.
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
bill_lines AS (
    SELECT json_extract_string(data, '$.id') AS billid, d.id AS billdetailid,
        make_timestamp(CAST(floor((TRY_CAST(d.toPeriod AS BIGINT) + 500) / 1000) AS BIGINT) * 1000000) AS billtoperiod
    FROM (SELECT data, unnest(from_json(json_extract_string(data, '$.billDetails'),
          '[{"id":"VARCHAR","toPeriod":"VARCHAR"}]')) AS d FROM bills)
),
pairs AS (
    SELECT p.paymentdetailid, b.billdetailid,
        min(struct_pack(billid := p.billid, consumercode := p.consumercode, paymentdate := p.paymentdate,
                        billtoperiod := b.billtoperiod)) AS r
    FROM payment_lines p JOIN bill_lines b ON p.billid = b.billid
    GROUP BY p.paymentdetailid, b.billdetailid
)
SELECT paymentdetailid, r.billid AS billid, r.consumercode AS consumercode, r.paymentdate AS paymentdate,
    r.billtoperiod AS billtoperiod,
    CAST(date_diff('day', CAST(r.billtoperiod AS DATE), CAST(r.paymentdate AS DATE)) AS INTEGER) AS delay_days
FROM pairs

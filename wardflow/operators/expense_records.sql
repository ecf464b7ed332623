-- One typed row per tenant expense document.
SELECT
    TRY_CAST(json_extract_string(data, '$.salary') AS DECIMAL(24,4)) AS salary,
    TRY_CAST(json_extract_string(data, '$.billsPaid') AS DECIMAL(24,4)) AS billspaid,
    TRY_CAST(json_extract_string(data, '$.amountPaid') AS DECIMAL(24,4)) AS amountpaid,
    TRY_CAST(json_extract_string(data, '$.totalBills') AS DECIMAL(24,4)) AS totalbills,
    TRY_CAST(json_extract_string(data, '$.amountUnpaid') AS DECIMAL(24,4)) AS amountunpaid,
    TRY_CAST(json_extract_string(data, '$.pendingBills') AS DECIMAL(24,4)) AS pendingbills,
    TRY_CAST(json_extract_string(data, '$.electricityBill') AS DECIMAL(24,4)) AS electricitybill,
    TRY_CAST(json_extract_string(data, '$.totalExpenditure') AS DECIMAL(24,4)) AS totalexpenditure,
    json_extract_string(data, '$.OMMisc') AS ommisc,
    json_extract_string(data, '$.tenantId') AS tenantid,
    TRY_CAST(json_extract_string(data, '$.fromDate') AS DATE) AS fromdate,
    TRY_CAST(json_extract_string(data, '$.toDate') AS DATE) AS todate
FROM tenant_expenses

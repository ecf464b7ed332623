"""Billing staging: one row per child of each billing document, typed.

Each document is parsed once with ``from_json`` against a declared shape.
Child arrays are captured as text and parsed a second time, which accepts
both a real JSON array and an array stored as a JSON string; empty, missing
or NULL arrays yield no rows (``explode``, never ``explode_outer``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import (epoch_ms_rounded_ntz, epoch_ms_timestamp,
                                        epoch_ms_utc_date, text_date)
from wardflow.sources import schemas as S


def epoch(text: Column) -> Column:
    """Epoch milliseconds written as a JSON integer or quoted digits -> long."""
    return text.try_cast("long")


def parse_document(df: DataFrame, ddl: str) -> DataFrame:
    return df.withColumn("_doc", F.from_json(F.col("data"), ddl))


def _doc(field: str) -> Column:
    return F.col("_doc").getField(field)


def amount(text: Column) -> Column:
    """A decimal amount; NULL where the text is none."""
    return text.try_cast(S.AMOUNT)


def child_rows(doc_array_text: Column, ddl: str) -> Column:
    return F.explode(F.from_json(doc_array_text, ddl))


BILL_LINE_COLUMNS = ["tenantid", "consumercode", "demandid", "billid", "billdetailid",
                     "billnumber", "billdate", "totalbillamount", "mobilenumber", "billamount",
                     "billtoperiod", "billfromperiod"]


def _load_columns(with_load: bool) -> list[str]:
    return ["load_id", "loaded_at"] if with_load else []


def bill_lines(bills: DataFrame, with_load: bool = False) -> DataFrame:
    """One row per bill detail; header values repeat on each line.

    ``with_load`` appends the load id and load time of each line's row.
    """
    docs = parse_document(bills, S.BILL_DDL).select(
        "_doc", *_load_columns(with_load),
        child_rows(_doc("billDetails"), S.BILL_DETAIL_DDL).alias("_d"))
    d = F.col("_d")
    return docs.select(
        _doc("tenantId").alias("tenantid"), _doc("consumerCode").alias("consumercode"),
        d.getField("demandId").alias("demandid"), _doc("id").alias("billid"),
        d.getField("id").alias("billdetailid"), _doc("billNumber").alias("billnumber"),
        epoch_ms_rounded_ntz(epoch(_doc("billDate"))).alias("billdate"),
        amount(_doc("totalAmount")).alias("totalbillamount"), _doc("mobileNumber").alias("mobilenumber"),
        amount(d.getField("amount")).alias("billamount"),
        epoch_ms_rounded_ntz(epoch(d.getField("toPeriod"))).alias("billtoperiod"),
        epoch_ms_rounded_ntz(epoch(d.getField("fromPeriod"))).alias("billfromperiod"),
        *_load_columns(with_load),
    )


def demand_lines(demands: DataFrame, with_load: bool = False) -> DataFrame:
    """One row per demand detail with its charge and the UTC dates of the period."""
    docs = parse_document(demands, S.DEMAND_DDL).select(
        "_doc", *_load_columns(with_load), child_rows(_doc("demandDetails"), S.DEMAND_DETAIL_DDL).alias("_d"))
    d = F.col("_d")
    return docs.select(
        _doc("tenantId").alias("tenantid"), _doc("id").alias("demandid"),
        _doc("status").alias("demandstatus"), _doc("consumerCode").alias("consumercode"),
        epoch_ms_utc_date(epoch(_doc("taxPeriodTo"))).alias("demandtodate"),
        epoch_ms_utc_date(epoch(_doc("taxPeriodFrom"))).alias("demandfromdate"),
        epoch_ms_utc_date(epoch(_doc("auditDetails").getField("lastModifiedTime")))
        .alias("lastmodifiedate"),
        d.getField("id").alias("demanddetailid"), amount(d.getField("taxAmount")).alias("demandamount"),
        *_load_columns(with_load),
    )


def payment_lines(payments: DataFrame, with_load: bool = False) -> DataFrame:
    """One row per payment detail, header totals repeated on each detail."""
    docs = parse_document(payments, S.PAYMENT_DDL).select(
        "_doc", *_load_columns(with_load), child_rows(_doc("paymentDetails"), S.PAYMENT_DETAIL_DDL).alias("_d"))
    d = F.col("_d")
    return docs.select(
        _doc("id").alias("paymentid"), _doc("tenantId").alias("tenantid"),
        amount(_doc("totalDue")).alias("totalpaymentdue"),
        amount(_doc("totalAmountPaid")).alias("totalpaymentpaid"),
        epoch_ms_rounded_ntz(epoch(_doc("transactionDate"))).alias("paymentdate"),
        epoch_ms_rounded_ntz(epoch(_doc("auditDetails").getField("lastModifiedTime")))
        .alias("lastmodifiedate"),
        _doc("transactionNumber").alias("paymenttxnnumber"),
        _doc("mobileNumber").alias("mobilenumber"), _doc("payerId").alias("payerid"),
        amount(d.getField("totalDue")).alias("totalpaymentdetaildue"),
        amount(d.getField("totalAmountPaid")).alias("totalpaymentdetailpaid"),
        d.getField("id").alias("paymentdetailid"), d.getField("billId").alias("billid"),
        d.getField("bill").getField("billNumber").alias("billnumber"),
        d.getField("bill").getField("consumerCode").alias("consumercode"),
        d.getField("receiptNumber").alias("receiptnumber"),
        epoch_ms_rounded_ntz(epoch(d.getField("receiptDate"))).alias("receiptdate"),
        *_load_columns(with_load),
    )


def expense_records(tenant_expenses: DataFrame) -> DataFrame:
    """One typed row per expense document: eight amounts, two texts, two dates."""
    docs = parse_document(tenant_expenses, S.EXPENSE_DDL)
    return docs.select(
        *[amount(_doc(k)).alias(k.lower()) for k in ("salary", "billsPaid", "amountPaid", "totalBills",
                                              "amountUnpaid", "pendingBills", "electricityBill",
                                              "totalExpenditure")],
        _doc("OMMisc").alias("ommisc"), _doc("tenantId").alias("tenantid"),
        text_date(_doc("fromDate")).alias("fromdate"), text_date(_doc("toDate")).alias("todate"),
    )


def connection_holders(water_connections: DataFrame) -> DataFrame:
    """One row per connection holder; missing balances become 0."""
    docs = parse_document(water_connections, S.CONNECTION_DDL).select(
        "_doc", child_rows(_doc("connectionHolders"), S.CONNECTION_HOLDER_DDL).alias("_h"))
    h = F.col("_h")
    zero = F.lit(0).cast(S.AMOUNT)
    return docs.select(
        _doc("id").alias("id"), _doc("status").alias("status"), _doc("tenantId").alias("tenantid"),
        _doc("propertyId").alias("propertyid"), _doc("connectionNo").alias("connectionno"),
        _doc("connectionType").alias("connectiontype"),
        _doc("applicationNo").alias("applicationno"),
        F.coalesce(amount(_doc("advance")), zero).alias("advance"),
        F.coalesce(amount(_doc("arrears")), zero).alias("arrears"),
        F.coalesce(amount(_doc("penalty")), zero).alias("penalty"),
        h.getField("uuid").alias("connectionholderuuid"),
        h.getField("name").alias("connectionholdername"),
        h.getField("gender").alias("connectionholdergender"),
        h.getField("mobileNumber").alias("connectionholdermobilenumber"),
    )


def demand_version_order() -> Column:
    """Order of a demand document's loaded versions, the latest first.

    Latest means the greatest lastModifiedTime, then the greatest loaded_at,
    then the smallest load_id.
    """
    modified = epoch(_doc("auditDetails").getField("lastModifiedTime"))
    return F.struct(modified.isNull(), F.negative(modified), F.col("loaded_at").isNull(),
                    F.negative(F.unix_micros(F.col("loaded_at"))), F.col("load_id"))


def demand_latest_version(demands: DataFrame) -> DataFrame:
    """The latest loaded version of each demand document, with its version count.

    A grouped ``min_by`` keeps one pass and a map-side partial aggregate.
    """
    row = F.struct(_doc("tenantId").alias("tenantid"), _doc("consumerCode").alias("consumercode"), _doc("status").alias("status"),
                   epoch(_doc("auditDetails").getField("lastModifiedTime")).alias("_lmt"), "load_id", "loaded_at")
    return (parse_document(demands, S.DEMAND_DDL).where(_doc("id").isNotNull()).groupBy(_doc("id").alias("demandid"))
            .agg(F.min_by(row, demand_version_order()).alias("_r"), F.count(F.lit(1)).alias("versions"))
            .select("demandid", "_r.tenantid", "_r.consumercode", "_r.status",
                    epoch_ms_timestamp(F.col("_r._lmt")).alias("lastmodified"), "versions",
                    "_r.load_id", "_r.loaded_at"))

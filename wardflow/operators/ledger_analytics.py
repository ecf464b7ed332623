"""Analyses over the billing documents and the monthly ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.functions.columns import WHITE, epoch_ms_rounded_ntz, epoch_ms_utc_date
from wardflow.operators.billing import amount, connection_holders, demand_version_order, _doc, epoch, parse_document
from wardflow.operators.components import components
from wardflow.sources import schemas as S

SUM_AMOUNT = "decimal(34,4)"


LEDGER_KEY = ["tenantid", "consumercode", "reporting_year", "reporting_month"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys where NULL matches NULL, keeping one copy of each key column."""
    l = left.alias("_l")
    r = right.alias("_r")
    cond = None
    for k in keys:
        c = F.col("_l." + k).eqNullSafe(F.col("_r." + k))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    keep = [F.coalesce(F.col("_l." + k), F.col("_r." + k)).alias(k) for k in keys]
    rest = ([F.col("_l." + c) for c in left.columns if c not in keys]
            + [F.col("_r." + c) for c in right.columns if c not in keys])
    return joined.select(*keep, *rest)


def month_index(year: Column, month_name: Column) -> Column:
    """Months since year 0 for a year and a full English month name."""
    month = F.month(F.to_date(F.concat(F.lit("2000 "), month_name), "yyyy MMMM"))
    return year * 12 + (month - 1)


def ledger_months(ledger: DataFrame) -> DataFrame:
    """One row per (tenant, consumer, year, month) of the ledger.

    Ledger rows repeat per user and connection status with the same
    amounts; the smallest amount tuple stands for the key.
    """
    pick = F.min(F.struct("total_amount_due", "total_amount_paid", "total_arrears",
                          "meeting_date")).alias("_m")
    return (ledger.groupBy(*LEDGER_KEY).agg(pick)
            .select(*LEDGER_KEY, "_m.*"))


def tenant_collection_rate(ledger: DataFrame) -> DataFrame:
    """Per tenant and month: total due, total paid, consumers and the share collected."""
    m = ledger_months(ledger)
    return (m.groupBy("tenantid", "reporting_year", "reporting_month")
            .agg(F.sum("total_amount_due").cast(SUM_AMOUNT).alias("total_due"),
                 F.sum("total_amount_paid").cast(SUM_AMOUNT).alias("total_paid"),
                 F.count_distinct("consumercode").alias("consumers"))
            .withColumn("collection_rate",
                        F.try_divide(F.col("total_paid").cast("double"),
                                     F.nullif(F.col("total_due"), F.lit(0)).cast("double"))))


def consumer_running_balance(ledger: DataFrame) -> DataFrame:
    """Per consumer and month: cumulative charges and payments and the balance carried."""
    m = ledger_months(ledger).withColumn(
        "_idx", month_index(F.col("reporting_year"), F.col("reporting_month")))
    w = (Window.partitionBy("consumercode", "tenantid").orderBy("_idx")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    due = F.col("total_amount_due").cast(SUM_AMOUNT)
    paid = F.col("total_amount_paid").cast(SUM_AMOUNT)
    return m.select(
        "consumercode", "tenantid", "reporting_year", "reporting_month",
        due.alias("due"), paid.alias("paid"),
        F.sum(due).over(w).cast(SUM_AMOUNT).alias("cumulative_due"),
        F.sum(paid).over(w).cast(SUM_AMOUNT).alias("cumulative_paid"),
    ).withColumn("balance", (F.col("cumulative_due") - F.col("cumulative_paid")).cast(SUM_AMOUNT))


def unmatched_payments(ledger: DataFrame) -> DataFrame:
    """Ledger months where money was collected but nothing was charged."""
    return (ledger_months(ledger)
            .where((F.col("total_amount_due") == 0) & (F.col("total_amount_paid") > 0))
            .select(*LEDGER_KEY, "meeting_date",
                    F.col("total_amount_paid").cast(SUM_AMOUNT).alias("total_amount_paid")))


def arrears_aging(ledger: DataFrame) -> DataFrame:
    """Per consumer: the current run of consecutive ledger months with arrears.

    One window per consumer, newest month first: a row belongs to the open
    run while every month so far has arrears and no calendar month is missing.
    """
    m = ledger_months(ledger).withColumn(
        "_idx", month_index(F.col("reporting_year"), F.col("reporting_month")))
    key = ["consumercode", "tenantid"]
    newest_first = Window.partitionBy(*key).orderBy(F.col("_idx").desc())
    upto = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_idx = F.first("_idx").over(newest_first)
    in_step = F.col("_idx") == last_idx - (F.row_number().over(newest_first) - 1)
    ok = in_step & (F.col("total_arrears") > 0)
    flagged = (m.withColumn("_ok", ok)
               .withColumn("_last", last_idx)
               .withColumn("_broken", F.max(~F.col("_ok")).over(upto)))
    zero = F.lit(0).cast(SUM_AMOUNT)
    return (flagged.groupBy(*key)
            .agg(F.max("_last").alias("_last"),
                 F.count_if(~F.col("_broken")).cast("int").alias("open_months"),
                 F.sum(F.when(~F.col("_broken"), F.col("total_arrears"))).alias("_open"))
            .select(*key,
                    F.make_date((F.col("_last") / 12).cast("int"), (F.col("_last") % 12 + 1).cast("int"),
                                F.lit(1)).alias("last_month"),
                    "open_months",
                    F.coalesce(F.col("_open").cast(SUM_AMOUNT), zero).alias("open_arrears")))


def kept_demands(demands: DataFrame) -> DataFrame:
    """Per demand id: header values of its latest version and the sum of that version's lines.

    Each detail id counts once; a latest version without lines has a NULL amount.
    ``charged_once`` tells whether any version has lines.  The lines travel with
    their version as text, so documents are parsed and shuffled once.
    """
    docs = parse_document(demands, S.DEMAND_DDL).where(_doc("id").isNotNull())
    has_lines = F.size(F.from_json(_doc("demandDetails"), S.DEMAND_DETAIL_DDL)) > 0
    version = F.struct(_doc("tenantId").alias("tenantid"), _doc("consumerCode").alias("consumercode"),
                       epoch_ms_utc_date(epoch(_doc("taxPeriodTo"))).alias("demandtodate"), _doc("demandDetails").alias("lines"))
    latest = docs.groupBy(_doc("id").alias("demandid")).agg(
        F.min_by(version, demand_version_order()).alias("_v"), F.max(F.coalesce(has_lines, F.lit(False))).alias("charged_once"))
    lines = latest.select("demandid", "charged_once", "_v.tenantid", "_v.consumercode", "_v.demandtodate",
                          F.explode_outer(F.from_json("_v.lines", S.DEMAND_DETAIL_DDL)).alias("_d"))
    header = ["tenantid", "consumercode", "demandtodate"]
    per_detail = (lines.groupBy("demandid", *header, "charged_once", F.col("_d.id").alias("demanddetailid"))
                  .agg(F.min(amount(F.col("_d.taxAmount"))).alias("amount")))
    return (per_detail.groupBy("demandid", *header, "charged_once")
            .agg(F.sum("amount").cast(SUM_AMOUNT).alias("demand_amount")).select("demandid", *header, "demand_amount", "charged_once"))


def demands_without_bills(demands: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Demands that no bill detail refers to, with the amount of their latest version."""
    billed = bill_lines.select("demandid").where(F.col("demandid").isNotNull())
    return kept_demands(demands).where("charged_once").drop("charged_once").join(billed, "demandid", "left_anti")


def bill_demand_reconciliation(demands: DataFrame, bill_lines_loaded: DataFrame) -> DataFrame:
    """Per demand: amount charged against amount billed, and whether they agree."""
    demand = kept_demands(demands).select("demandid", "demand_amount")
    ordering = F.struct(F.col("loaded_at").isNull(), F.negative(F.unix_micros("loaded_at")),
                        F.col("load_id"))
    per_detail = (bill_lines_loaded.where(F.col("demandid").isNotNull())
                  .groupBy("demandid", "billdetailid")
                  .agg(F.min_by("billamount", ordering).alias("billamount")))
    billed = (per_detail.groupBy("demandid")
              .agg(F.sum("billamount").cast(SUM_AMOUNT).alias("billed_amount")))
    j = demand.join(billed, "demandid", "full")
    return j.select(
        "demandid", "demand_amount", "billed_amount",
        (F.col("billed_amount") - F.col("demand_amount")).cast(SUM_AMOUNT).alias("difference"),
        F.when(F.col("demand_amount").isNotNull() & F.col("billed_amount").isNotNull(),
               F.when(F.col("demand_amount") == F.col("billed_amount"), "match")
               .otherwise("mismatch"))
        .when(F.col("billed_amount").isNull(), "unbilled")
        .otherwise("no_demand").alias("status"))


def payment_detail_consistency(payment_lines: DataFrame) -> DataFrame:
    """Payments with several details, or whose header total differs from their details."""
    per_detail = (payment_lines.groupBy("paymentid", "paymentdetailid")
                  .agg(F.max("tenantid").alias("tenantid"),
                       F.max("totalpaymentpaid").alias("header_paid"),
                       F.max("totalpaymentdetailpaid").alias("detail_paid")))
    per_payment = (per_detail.groupBy("paymentid")
                   .agg(F.max("tenantid").alias("tenantid"),
                        F.count_distinct("paymentdetailid").alias("details"),
                        F.max("header_paid").cast(SUM_AMOUNT).alias("header_paid"),
                        F.sum("detail_paid").cast(SUM_AMOUNT).alias("details_paid")))
    return (per_payment
            .where((F.col("details") > 1) | ~F.col("header_paid").eqNullSafe(F.col("details_paid")))
            .withColumn("ledger_overcount",
                        (F.col("header_paid") * (F.col("details") - 1)).cast(SUM_AMOUNT)))


def connection_status_conflicts(water_connections: DataFrame) -> DataFrame:
    """Connection numbers listed with more than one status."""
    docs = parse_document(water_connections, S.CONNECTION_DDL).select(
        _doc("connectionNo").alias("connectionno"), _doc("status").alias("status"))
    return (docs.where(F.col("connectionno").isNotNull())
            .groupBy("connectionno")
            .agg(F.sort_array(F.collect_set("status")).alias("statuses"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.size("statuses") > 1))


def expense_ratio_by_tenant(expenses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per tenant and year: spending against collections."""
    spent = (expenses.groupBy("tenantid", F.year("todate").alias("year"))
             .agg(F.sum("totalexpenditure").alias("expenditure")))
    collected = (ledger_months(ledger)
                 .groupBy("tenantid", F.col("reporting_year").alias("year"))
                 .agg(F.sum("total_amount_paid").alias("collected")))
    zero = F.lit(0).cast(SUM_AMOUNT)
    j = null_safe_join(spent, collected, ["tenantid", "year"], "full")
    return j.select(
        "tenantid", "year",
        F.coalesce(F.col("expenditure").cast(SUM_AMOUNT), zero).alias("expenditure"),
        F.coalesce(F.col("collected").cast(SUM_AMOUNT), zero).alias("collected"),
    ).withColumn("ratio", F.try_divide(F.col("expenditure").cast("double"),
                                       F.nullif(F.col("collected"), F.lit(0)).cast("double")))


def tenant_id_unmatched(billing_tables: list[DataFrame], tenants: DataFrame) -> DataFrame:
    """Billing tenant ids with no survey user, and survey tenant ids with no billing documents."""
    ids = None
    for t in billing_tables:
        part = t.select(F.get_json_object("data", "$.tenantId").alias("tenantid"))
        ids = part if ids is None else ids.unionByName(part)
    billing = (ids.where(F.col("tenantid").isNotNull()).groupBy("tenantid")
               .agg(F.count(F.lit(1)).alias("documents")))
    survey = (tenants.select("tenantid").where(F.col("tenantid").isNotNull()).distinct()
              .withColumn("_survey", F.lit(True)))
    j = billing.join(survey, "tenantid", "full")
    return (j.where(F.col("documents").isNull() | F.col("_survey").isNull())
            .select("tenantid",
                    F.when(F.col("_survey").isNull(), "billing_only").otherwise("survey_only")
                    .alias("side"),
                    F.coalesce(F.col("documents"), F.lit(0)).cast("long").alias("documents")))


def consumer_payment_delay(payment_lines: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Per payment detail and bill line: days from the end of the billed period to payment."""
    p = payment_lines.select("paymentdetailid", "billid", "consumercode", "paymentdate")
    b = bill_lines.select("billid", "billdetailid", "billtoperiod")
    pairs = (p.join(b, "billid", "inner")
             .groupBy("paymentdetailid", "billdetailid")
             .agg(F.min(F.struct("billid", "consumercode", "paymentdate", "billtoperiod")).alias("_r")))
    return pairs.select(
        "paymentdetailid", "_r.billid", "_r.consumercode", "_r.paymentdate", "_r.billtoperiod",
        F.datediff(F.to_date("_r.paymentdate"), F.to_date("_r.billtoperiod")).alias("delay_days"))


def approx_consumers_per_tenant(demand_lines: DataFrame, log_entries: int = 13) -> DataFrame:
    """Estimated distinct consumers charged per tenant.

    A theta sketch per tenant keeps up to 2**log_entries hashes, so it counts
    exactly below that and within about 2 percent above; only sketches cross the
    shuffle.
    """
    sketch = F.theta_sketch_agg("consumercode", log_entries)
    return (demand_lines.groupBy("tenantid").agg(F.theta_sketch_estimate(sketch).alias("estimate"))
            .select("tenantid", F.coalesce("estimate", F.lit(0)).cast("long").alias("consumers_estimate")))


def _document_sums(documents: DataFrame, month: Column, details: Column, value: str) -> DataFrame:
    """Tenant, month, sum of the lines and load time of every loaded document with lines."""
    lines = documents.select(_doc("tenantId").alias("tenantid"), F.trunc(month, "month").alias("month_start"),
                             "loaded_at", details.alias("lines"))
    total = F.aggregate("lines", F.lit(0).cast(SUM_AMOUNT), lambda total, line: (
        total + F.coalesce(amount(line[value]), F.lit(0))).cast(SUM_AMOUNT))
    return (lines.where((F.size("lines") > 0) & F.col("month_start").isNotNull())
            .select("tenantid", "month_start", "loaded_at", total.alias("total")))


def ledger_restatement(demands: DataFrame, payments: DataFrame) -> DataFrame:
    """Per tenant and month: charges and payments known when the month closed, and now.

    A month closes a month after its end, as its payments are made in between.
    A document's lines share its tenant and month, so they are summed before any shuffle.
    """
    d = parse_document(demands, S.DEMAND_DDL)
    due = _document_sums(d, epoch_ms_utc_date(epoch(_doc("taxPeriodTo"))),
                         F.from_json(_doc("demandDetails"), S.DEMAND_DETAIL_DDL), "taxAmount")
    p = parse_document(payments, S.PAYMENT_DDL).withColumn("paid", amount(_doc("totalAmountPaid")))
    # Every line of a payment carries the payment's total.
    lines = F.transform(F.from_json(_doc("paymentDetails"), S.PAYMENT_DETAIL_DDL),
                        lambda line: F.struct(F.col("paid").cast("string").alias("paid")))
    paid = _document_sums(p, F.add_months(epoch_ms_rounded_ntz(epoch(_doc("transactionDate"))).cast("date"), -1),
                          lines, "paid")
    both = due.withColumn("side", F.lit("due")).unionByName(paid.withColumn("side", F.lit("paid")))
    late = F.coalesce(F.col("loaded_at") >= F.add_months("month_start", 2).cast("timestamp"), F.lit(False))
    in_time = F.col("loaded_at").isNotNull() & ~late

    def total(side: str, condition: Column) -> Column:
        value = F.when((F.col("side") == side) & condition, F.col("total")).otherwise(F.lit(0).cast(SUM_AMOUNT))
        return F.sum(value).cast(SUM_AMOUNT)

    return both.groupBy("tenantid", "month_start").agg(
        total("due", in_time).alias("due_at_close"), total("due", F.lit(True)).alias("due_now"),
        total("paid", in_time).alias("paid_at_close"), total("paid", F.lit(True)).alias("paid_now"),
        F.count_if(late).alias("late_documents"))


def demand_settlement(demands: DataFrame, payment_lines_loaded: DataFrame) -> DataFrame:
    """Per demand: how much of it the consumer's payments cover, oldest charge first, and since when.

    Charges and payments lie on one scale, the money summed so far.  A charge is
    settled by the first payment that ends at or beyond the charge's own end, so
    one sort of both finds it without pairing them.  A demand without a consumer
    is a group of its own, which no payment meets.
    """
    zero = F.lit(0).cast(SUM_AMOUNT)
    group = ["consumercode", "alone"]
    so_far = Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    charges = (kept_demands(demands)
               .withColumn("charged", F.greatest(F.coalesce("demand_amount", zero), zero))
               .withColumn("alone", F.when(F.col("consumercode").isNull(), F.col("demandid")))
               .withColumn("end", F.sum("charged").over(
                   so_far.orderBy(F.col("demandtodate").asc_nulls_last(), "demandid")).cast(SUM_AMOUNT)))
    newest = F.struct(F.col("loaded_at").isNull(), F.negative(F.unix_micros("loaded_at")), F.col("load_id"))
    payments = (payment_lines_loaded.groupBy("paymentid", "paymentdetailid")
                .agg(F.min_by(F.struct("consumercode", "paymentdate", "totalpaymentdetailpaid"), newest).alias("p"))
                .select("p.consumercode", F.lit(None).cast("string").alias("alone"), F.col("p.paymentdate").alias("paymentdate"),
                        F.col("p.totalpaymentdetailpaid").cast(SUM_AMOUNT).alias("paid"), "paymentid", "paymentdetailid")
                .where(F.col("consumercode").isNotNull() & (F.col("paid") > 0))
                .withColumn("end", F.sum("paid").over(so_far.orderBy(
                    F.col("paymentdate").asc_nulls_last(), "paymentid", "paymentdetailid")).cast(SUM_AMOUNT)))
    scale = (charges.select(*group, "end", "demandid", "demandtodate", "charged", F.lit(None).cast("struct<day:date>").alias("payment"))
             .unionByName(payments.select(*group, "end", F.struct(F.to_date("paymentdate").alias("day")).alias("payment")),
                          allowMissingColumns=True))
    # From the greatest end down, payments before the charges that end where they do.
    down = Window.partitionBy(*group).orderBy(F.col("end").desc(), F.col("payment").isNull())
    settling = F.last("payment", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    most = F.max(F.when(F.col("payment").isNotNull(), F.col("end"))).over(Window.partitionBy(*group))
    covered = F.least(F.greatest(F.coalesce(most, zero) - (F.col("end") - F.col("charged")), zero), F.col("charged"))
    return (scale.withColumn("settling", settling).withColumn("settled", covered.cast(SUM_AMOUNT))
            .where(F.col("demandid").isNotNull())
            .select("demandid", "consumercode", "demandtodate", "charged", "settled",
                    (F.col("charged") - F.col("settled")).cast(SUM_AMOUNT).alias("open_amount"),
                    F.when(F.col("charged") > 0, F.col("settling.day")).alias("settled_on")))


def consumer_households(water_connections: DataFrame, settlement: DataFrame) -> DataFrame:
    """Connections grouped by shared holders or mobile numbers, also through others, and what each group owes.

    Every connection is linked to the smallest one with the same holder or
    number, so a number that very many share gives one link each, not all pairs.
    """
    numbers = (parse_document(water_connections, S.CONNECTION_DDL).select(_doc("connectionNo").alias("connectionno"))
               .where("connectionno is not null").distinct())
    holders = connection_holders(water_connections)
    shared = (holders.where("connectionno is not null").select("connectionno", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.btrim(F.col(column), F.lit(WHITE)).alias("value"))
        for kind, column in (("holder", "connectionholderuuid"), ("mobile", "connectionholdermobilenumber"))))).alias("_k"))
        .select("connectionno", "_k.*").where("value != ''").distinct())
    first = shared.groupBy("kind", "value").agg(F.min("connectionno").alias("a"))
    roots = components(shared.join(first, ["kind", "value"]).select("a", F.col("connectionno").alias("b")))
    zero = F.lit(0).cast(SUM_AMOUNT)
    owed = settlement.groupBy(F.col("consumercode").alias("connectionno")).agg(F.sum("open_amount").cast(SUM_AMOUNT).alias("open_amount"))
    members = (numbers.join(roots.select(F.col("node").alias("connectionno"), "root"), "connectionno", "left")
               .join(owed, "connectionno", "left")
               .select("connectionno", F.coalesce("root", "connectionno").alias("household_id"), F.coalesce("open_amount", zero).alias("open_amount")))
    # A household of very many connections is summed in parts and joined back, never sorted in one task.
    households = members.groupBy("household_id").agg(
        F.count("*").alias("connections"), F.sum("open_amount").cast(SUM_AMOUNT).alias("household_open_amount"))
    return members.join(households, "household_id").select(
        "connectionno", "household_id", "connections", "open_amount", "household_open_amount")

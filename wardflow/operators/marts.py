"""Marts: user tenants, the monthly ledger, income against expense, the task
grid, roster coverage and the service scorecard."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import observations as ob
from wardflow.functions.columns import month_abbreviation, month_label, month_name, ward_code, tenant_id

LEDGER_AMOUNT = "decimal(34,4)"
NO_USERNAME = "No Username"
UNKNOWN = "Unknown"


def user_tenants(supply_log: DataFrame) -> DataFrame:
    """Each field user's billing tenant id, from the location of their latest log book.

    Ties on the creation time go to the smallest location tuple.
    """
    ordering = F.struct(F.col("created_at_timestamp").isNotNull(),
                        F.negative(F.unix_micros(F.to_timestamp(F.col("created_at_timestamp")))),
                        "district_name", "block_name", "gp_name", "ward_name")
    latest = (supply_log.groupBy("username")
              .agg(F.min_by(F.struct("district_name", "block_name", "gp_name", "ward_name"),
                            ordering).alias("_l"))
              .select("username", "_l.*"))
    return latest.select(
        "district_name", "block_name", "gp_name", "ward_name",
        ward_code(F.col("ward_name")).alias("ward_code"), "username",
        tenant_id(F.col("district_name"), F.col("block_name"), F.col("gp_name"),
                  F.col("ward_name")).alias("tenantid"),
    )


def _month_key(d):
    return [month_name(d).alias("reporting_month"), F.year(d).alias("reporting_year")]


def paid_by_month(payment_lines: DataFrame, paid_from_details: bool = False) -> DataFrame:
    """Payments shifted back one month, summed per consumer, tenant and month.

    The header total repeats on every detail of a payment and is summed as it
    stands, so a payment with n details counts n times.  ``paid_from_details``
    sums each detail's own paid amount instead.
    """
    amount = "totalpaymentdetailpaid" if paid_from_details else "totalpaymentpaid"
    shifted = payment_lines.select(
        "consumercode", "tenantid", F.col(amount).alias("totalpaymentpaid"),
        (F.col("paymentdate") - F.make_ym_interval(F.lit(0), F.lit(1))).alias("_d"))
    return (shifted.groupBy("consumercode", "tenantid", *_month_key(F.col("_d")))
            .agg(F.min(F.to_date("_d")).alias("meeting_date"),
                 F.sum("totalpaymentpaid").alias("amount_paid")))


def due_by_month(demand_lines: DataFrame) -> DataFrame:
    """Charges summed per consumer, tenant and month of the period end."""
    return (demand_lines.groupBy("consumercode", "tenantid", *_month_key(F.col("demandtodate")))
            .agg(F.min("demandtodate").alias("meeting_date"),
                 F.sum("demandamount").alias("amount_due")))


LEDGER_COLUMNS = ["tenantid", "consumercode", "meeting_date", "reporting_month",
                  "reporting_year", "status", "total_amount_paid", "total_amount_due",
                  "total_advance", "total_arrears", "username", "माह"]


def monthly_ledger(payment_lines: DataFrame, demand_lines: DataFrame,
                   holders: DataFrame, tenants: DataFrame, join_on_tenant: bool = False,
                   paid_from_details: bool = False) -> DataFrame:
    """Due against paid per consumer and month, with connection status and user.

    Charges and payments are aggregated before they are joined, and the
    connection side is reduced to distinct (connection, status) pairs before
    its join, so holders never fan the ledger out.  By default the two sides
    join on consumer, month and year only, as the ledger always has, so a
    consumer code used by two tenants cross-matches; ``join_on_tenant`` adds
    the tenant to the join.  ``paid_from_details`` is passed to
    ``paid_by_month``.
    """
    p = paid_by_month(payment_lines, paid_from_details).alias("p")
    d = due_by_month(demand_lines).alias("d")
    cond = ((F.col("p.consumercode") == F.col("d.consumercode"))
            & (F.col("p.reporting_month") == F.col("d.reporting_month"))
            & (F.col("p.reporting_year") == F.col("d.reporting_year")))
    if join_on_tenant:
        cond = cond & (F.col("p.tenantid") == F.col("d.tenantid"))
    joined = p.join(d, cond, "full")
    paid = F.coalesce(F.col("p.amount_paid"), F.lit(0)).cast(LEDGER_AMOUNT)
    due = F.coalesce(F.col("d.amount_due"), F.lit(0)).cast(LEDGER_AMOUNT)
    both = joined.select(
        *[F.coalesce(F.col("d." + c), F.col("p." + c)).alias(c)
          for c in ("consumercode", "tenantid", "meeting_date", "reporting_month", "reporting_year")],
        paid.alias("total_amount_paid"), due.alias("total_amount_due"),
        (paid - due).cast(LEDGER_AMOUNT).alias("total_advance"),
        (due - paid).cast(LEDGER_AMOUNT).alias("total_arrears"),
    )
    statuses = holders.select(F.col("connectionno").alias("consumercode"), "status").distinct()
    users = tenants.select("tenantid", "username").where(F.col("tenantid").isNotNull())
    enriched = (both.join(statuses, "consumercode", "left")
                .join(users, "tenantid", "left")
                .withColumn("username", F.coalesce(F.col("username"), F.lit(NO_USERNAME))))
    grouped = (enriched.groupBy("tenantid", "consumercode", "reporting_month", "reporting_year",
                                "total_amount_paid", "total_amount_due", "total_advance",
                                "total_arrears", "username", "status")
               .agg(F.min("meeting_date").alias("meeting_date")))
    label = F.when(F.col("reporting_month").isNotNull(),
                   month_label(F.to_date(F.concat(F.lit("2000 "), F.col("reporting_month")),
                                         "yyyy MMMM")))
    return grouped.select(*[c for c in LEDGER_COLUMNS if c != "माह"], label.alias("माह"))


# The expense side labels months as 'MM - Month'; its month names are
# blank-padded to nine characters, the ledger's are not, so ledger months
# match only for September and the rest read 'Unknown'.
def _padded_month_label(padded_name):
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for i, name in enumerate(["January", "February", "March", "April", "May", "June", "July",
                              "August", "September", "October", "November", "December"], 1):
        expr = expr.when(padded_name == name.ljust(9), F.lit(f"{i:02d} - {name}"))
    return expr.otherwise(F.lit(UNKNOWN))


def income_vs_expense(ledger: DataFrame, expenses: DataFrame,
                      true_month_labels: bool = False) -> DataFrame:
    """Collections against spending per tenant and date.

    Spending is summed per tenant and expense date and matched to ledger rows
    on tenant and ledger date + 1 day.  The ledger is first summed to one row
    per (tenant, user, month, year, date): every ledger row of such a group
    meets the same expense row and lands in the same output row, so the sum
    is unchanged, while the busy tenant's many consumers collapse before the
    full outer join (which adaptive skew handling cannot split).

    Ledger month names are not blank-padded while the labels expect padded
    names, so by default ledger rows other than September read 'Unknown'.
    ``true_month_labels`` pads them first and labels every month.
    """
    e = (expenses.groupBy("tenantid", F.col("todate").alias("meeting_date"))
         .agg(F.coalesce(F.sum("totalexpenditure"), F.lit(0)).alias("total_expenditure"))
         .withColumn("month_name", F.rpad(F.date_format("meeting_date", "MMMM"), 9, " "))
         .alias("e"))
    month = F.col("reporting_month")
    d = (ledger.groupBy("tenantid", "username", "reporting_month", "reporting_year",
                        F.date_add("meeting_date", 1).alias("_next"))
         .agg(F.sum("total_amount_paid").alias("total_amount_paid"))
         .withColumn("reporting_month", F.rpad(month, 9, " ") if true_month_labels else month)
         .alias("d"))
    joined = d.join(e, (F.col("d.tenantid") == F.col("e.tenantid"))
                    & (F.col("d._next") == F.col("e.meeting_date")), "full")
    month_text = F.coalesce(F.col("d.reporting_month"), F.col("e.month_name"))
    final = joined.select(
        F.coalesce(F.col("d.tenantid"), F.col("e.tenantid")).alias("tenantid"),
        F.coalesce(F.col("d.username"), F.lit(UNKNOWN)).alias("username"),
        F.coalesce(F.col("e.total_expenditure"), F.lit(0)).alias("total_expenditure"),
        F.coalesce(F.col("d._next"), F.col("e.meeting_date")).alias("meeting_date"),
        F.coalesce(F.col("d.reporting_year"), F.year(F.col("e.meeting_date"))).alias("reporting_year"),
        _padded_month_label(month_text).alias("month_label"),
        F.coalesce(F.col("d.total_amount_paid"), F.lit(0)).alias("total_amount_paid"),
    )
    return (final.groupBy("tenantid", "username", "month_label", "reporting_year", "meeting_date")
            .agg(F.max("total_expenditure").alias("total_expenditure"),
                 F.sum("total_amount_paid").alias("total_amount_paid"))
            .select("tenantid", "username", F.col("month_label").alias("माह"),
                    F.col("reporting_year").alias("वर्ष"), "meeting_date",
                    "total_expenditure", "total_amount_paid"))


TASK_COLUMNS = [("WIMC Meeting", ob.COMMITTEE_MEETING), ("Jal Chaupal", ob.COMMUNITY_MEETING),
                ("Log book record", ob.LOG_BOOK), ("Water Quality Testing", ob.WATER_QUALITY),
                ("Tank Cleaning", ob.TANK_CLEANING)]


def task_matrix(dedup: DataFrame) -> DataFrame:
    """'Yes' / 'No' per form type, per user and business date (orphan submissions count)."""
    dated = dedup.where(F.col("meeting_date").isNotNull())
    flags = [F.max(F.when(F.col("encounter_type") == form, "Yes").otherwise("No")).alias(col)
             for col, form in TASK_COLUMNS]
    return (dated.groupBy("meeting_date", "username").agg(*flags)
            .select("meeting_date", "username", F.year("meeting_date").alias("वर्ष"),
                    month_abbreviation(F.col("meeting_date")).alias("reporting_month"),
                    *[c for c, _ in TASK_COLUMNS]))


ROSTER_COVERAGE_COLUMNS = ["survey_username", "name", "mobile_numbers", "ward_name", "block_name",
                           "district_name", "gp_name", "username", "tenantid", "ward_code",
                           "data_received"]


def roster_coverage(roster: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rostered users with their catchment, derived tenant and whether they reported."""
    parts = [F.when(F.col("catchment").isNotNull(),
                    F.lower(F.trim(F.split_part(F.col("catchment"), F.lit(","), F.lit(i)))))
             for i in range(1, 5)]
    r = roster.select(
        F.lower(F.col("survey_username")).alias("survey_username"),
        F.col("display_name").alias("name"), "mobile_numbers",
        parts[0].alias("district_name"), parts[1].alias("block_name"),
        parts[2].alias("gp_name"), parts[3].alias("ward_name"))
    t = tenants.select(F.lower(F.col("username")).alias("username"), "tenantid", "ward_code")
    joined = r.join(t, r["survey_username"] == t["username"], "left")
    return joined.select(
        *[c for c in ROSTER_COVERAGE_COLUMNS if c != "data_received"],
        F.when(F.col("username").isNotNull(), "YES").otherwise("NO").alias("data_received"))


# Scorecard column names as published (Hindi display names) and their meaning.
SCORE_COLUMNS = {
    "avg_supply_days": "पानी के औसत दिनों",
    "supply_days": "जलापूर्ति_वाले_दिन",
    "supply_score": "जल_उपलब्धता",
    "quality_score": "जल_गुणवत्ता",
    "committee_score": "wimc_मीटिंग",
    "community_score": "जल_चौपाल",
    "collection_score": "जल_टैरिफ_संग्रह",
    "total_score": "कुल_स्कोर",
    "quality_tests": "जल_गुणवत्ता_परीक्षण",
    "tank_cleanings": "टैंक_सफाई_की_संख्या",
    "committee_meetings": "wimc_बैठक_की_संख्या",
    "community_meetings": "जल_चौपाल_की_संख्या",
}
SCORE_NAMES = ["supply_score", "quality_score", "committee_score", "community_score",
               "collection_score"]


def _meeting_tier(count):
    return (F.when(count > 4, F.lit(1.0)).when(count.between(2, 4), F.lit(0.5))
            .otherwise(F.lit(0.0)))


def fact_activity(supply_log: DataFrame, quality: DataFrame, committee: DataFrame,
                  community: DataFrame, tank: DataFrame) -> DataFrame:
    """The rows of ``facts.form_activity``, read from the five stored facts; a water test has nine."""
    days = ["days_with_water", "days_no_water"]
    found = supply_log.select("username", F.lit(ob.LOG_BOOK).alias("form"), "meeting_date",
                              F.lit(None).cast("string").alias("encounter_id"), *days)
    for form, fact in ((ob.WATER_QUALITY, quality), (ob.COMMITTEE_MEETING, committee),
                       (ob.COMMUNITY_MEETING, community), (ob.TANK_CLEANING, tank)):
        found = found.unionByName(fact.select(
            "username", F.lit(form).alias("form"), "meeting_date", "encounter_id",
            *[F.lit(None).cast("int").alias(c) for c in days]))
    return found


def service_scorecard(activity: DataFrame, ledger: DataFrame, as_of: _dt.date) -> DataFrame:
    """Five trailing service scores and their total, per field user.

    The population is users with a log book dated within 180 days of
    ``as_of``; the other inputs look back six calendar months.  ``activity``
    (see ``facts.form_activity``) is grouped once; log books without a user
    share a row, which has no other activity.
    """
    as_of_lit = F.lit(as_of).cast("date")
    since_months = F.add_months(as_of_lit, -6)
    log_book = (F.col("form") == ob.LOG_BOOK) & (F.col("meeting_date") >= F.date_sub(as_of_lit, 180))

    def recent(form, column):
        return F.when((F.col("form") == form) & (F.col("meeting_date") >= since_months)
                      & F.col("username").isNotNull(), F.col(column))

    stats = (activity.groupBy("username")
             .agg(F.count_if(log_book).alias("_log_books"),
                  F.avg(F.when(log_book, F.col("days_with_water"))).alias("avg_supply_days"),
                  F.sum(F.when(log_book, F.col("days_with_water"))).alias("_with"),
                  F.sum(F.when(log_book, F.col("days_with_water") + F.col("days_no_water"))).alias("total_days"),
                  F.max(recent(ob.WATER_QUALITY, "meeting_date")).alias("_last_test"),
                  F.size(F.collect_set(recent(ob.WATER_QUALITY, "meeting_date"))).cast("long").alias("_tests"),
                  F.count(recent(ob.COMMITTEE_MEETING, "meeting_date")).alias("_committee"),
                  F.count(recent(ob.COMMUNITY_MEETING, "meeting_date")).alias("_community"),
                  F.count_distinct(recent(ob.TANK_CLEANING, "encounter_id")).alias("_tank"))
             .where("_log_books > 0"))
    tariff = ledger.where(F.col("meeting_date") >= since_months).groupBy("username").agg(
        F.sum("total_amount_paid").alias("_collected"), F.sum("total_amount_due").alias("_target"))
    joined = stats.join(tariff, "username", "left")

    ratio = F.try_divide(F.col("_with").cast("double"), F.col("total_days").cast("double"))
    collect_ratio = F.try_divide(F.col("_collected").cast("double"),
                                 F.nullif(F.col("_target"), F.lit(0)).cast("double"))
    scored = joined.select(
        "username", "total_days", "avg_supply_days",
        F.coalesce(F.col("_with"), F.lit(0)).alias("supply_days"),
        (ratio * 100).alias("percent_days_with_water"),
        F.when(ratio >= 0.9, 1.0).when(ratio >= 0.6, 0.5).otherwise(0.0).alias("supply_score"),
        F.when(F.col("_last_test") >= since_months, 1.0).otherwise(0.0).alias("quality_score"),
        _meeting_tier(F.col("_committee")).alias("committee_score"),
        _meeting_tier(F.col("_community")).alias("community_score"),
        F.when(collect_ratio >= 0.5, 1.0).when(collect_ratio >= 0.25, 0.5).otherwise(0.0)
        .alias("collection_score"),
        F.col("_tests").alias("quality_tests"),
        F.col("_tank").alias("tank_cleanings"),
        F.col("_committee").alias("committee_meetings"),
        F.col("_community").alias("community_meetings"),
    )
    total = sum((F.col(c) for c in SCORE_NAMES[1:]), F.col(SCORE_NAMES[0]))
    ordered = ["total_days", "avg_supply_days", "supply_days", "percent_days_with_water",
               *SCORE_NAMES, "total_score", "quality_tests", "tank_cleanings",
               "committee_meetings", "community_meetings"]
    return scored.withColumn("total_score", total).select(
        "username", *[F.col(c).alias(SCORE_COLUMNS.get(c, c)) for c in ordered])

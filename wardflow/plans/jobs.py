"""One job per warehouse table: each takes a session and the folder of raw tables.

These are the entry points a scheduler calls.  Each builds its table from
the raw inputs with default run parameters; builds that write several
tables live in ``wardflow.plans.builds``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import dimensions as _dim
from wardflow.operators import flatten as _flatten
from wardflow.operators import ledger_analytics as _la
from wardflow.operators import matching as _match
from wardflow.operators import places as _places
from wardflow.operators import quality as _q
from wardflow.operators import quarantine as _qa
from wardflow.operators import survey_analytics as _sa
from wardflow.operators.billing import bill_lines as _bill_lines
from wardflow.operators.billing import payment_lines as _payment_lines
from wardflow.plans import builds as _builds
from wardflow.plans import storage as _storage
from wardflow.plans.warehouse import Warehouse, use_utc
from wardflow.sources.schemas import BILLING_TABLES
from wardflow.sources.tables import stream_path
from wardflow.streaming import jobs as _stream

REPORTING_FIRST_MONTH = _dt.date(2023, 1, 1)
REPORTING_LAST_MONTH = _dt.date(2024, 12, 1)
LATE_THRESHOLD_DAYS = 30


def normalize_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey submissions: parsed timestamps, author, change type and business date."""
    return Warehouse(spark, data_dir).normalize_encounters()


def normalize_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subject registrations: parsed timestamps, author and change type."""
    return Warehouse(spark, data_dir).normalize_subjects()


def dedup_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest submission per content key; re-submissions and repeated rows removed."""
    return Warehouse(spark, data_dir).dedup_encounters()


def location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct subject location with first creation and last modification."""
    return Warehouse(spark, data_dir).location_changes()


def activity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct form types with hashed keys and run audit columns."""
    return Warehouse(spark, data_dir).activity_dimension()


def subject_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject row mapped to its location parts through a hashed key."""
    return Warehouse(spark, data_dir).subject_bridge()


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension with a 'block ward' label and run audit columns."""
    return Warehouse(spark, data_dir).location_dimension()


def user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location per field user, from the subjects of their submissions."""
    return Warehouse(spark, data_dir).user_locations()


def supply_log_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log book: days with and without water in the month and the 27-day goal."""
    return Warehouse(spark, data_dir).supply_log_fact()


def community_meeting_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community (Jal Chaupal) meeting: attendance, remarks, photo slots."""
    return Warehouse(spark, data_dir).community_meeting_fact()


def committee_meeting_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committee (WIMC) meeting: member and women attendance, remarks, photos."""
    return Warehouse(spark, data_dir).committee_meeting_fact()


def tank_cleaning_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tank cleaning: date, place, author and remarks."""
    return Warehouse(spark, data_dir).tank_cleaning_fact()


def water_quality_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per water test: nine parameter rows with reading and printed limit."""
    return Warehouse(spark, data_dir).water_quality_fact()


def task_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes / No per form type, per field user and business date."""
    return Warehouse(spark, data_dir).task_matrix()


def bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bill detail with typed amounts and periods."""
    return Warehouse(spark, data_dir).bill_lines()


def demand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per demand detail with the charge and the period dates."""
    return Warehouse(spark, data_dir).demand_lines()


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment detail with the header totals repeated."""
    return Warehouse(spark, data_dir).payment_lines()


def expense_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per tenant expense document."""
    return Warehouse(spark, data_dir).expense_records()


def connection_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per water connection holder."""
    return Warehouse(spark, data_dir).connection_holders()


def demand_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded version of each demand document and its version count."""
    return Warehouse(spark, data_dir).demand_latest_version()


def user_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field user's billing tenant id, from their latest log book's location."""
    return Warehouse(spark, data_dir).user_tenants()


def monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due against paid per consumer, tenant and month, with status and user."""
    return Warehouse(spark, data_dir).monthly_ledger()


def income_vs_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections against spending per tenant and date."""
    return Warehouse(spark, data_dir).income_vs_expense()


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rostered field users flagged by whether they have reported."""
    return Warehouse(spark, data_dir).roster_coverage()


def service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five trailing service scores (0-1 each) and their total per field user."""
    return Warehouse(spark, data_dir).service_scorecard()



# Ledger and billing analyses

def tenant_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and month: total due, total paid and the share collected."""
    return _la.tenant_collection_rate(Warehouse(spark, data_dir).monthly_ledger())


def consumer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer and month: cumulative charges, payments and balance."""
    return _la.consumer_running_balance(Warehouse(spark, data_dir).monthly_ledger())


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger months where money was collected but nothing was charged."""
    return _la.unmatched_payments(Warehouse(spark, data_dir).monthly_ledger())


def arrears_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer: the current run of consecutive months in arrears."""
    return _la.arrears_aging(Warehouse(spark, data_dir).monthly_ledger())


def demands_without_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demands that no bill detail refers to."""
    wh = Warehouse(spark, data_dir)
    return _la.demands_without_bills(wh.raw("demands"), wh.bill_lines())


def bill_demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand: amount charged against amount billed."""
    wh = Warehouse(spark, data_dir)
    return _la.bill_demand_reconciliation(wh.raw("demands"), _bill_lines(wh.raw("bills"), with_load=True))


def payment_detail_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with several details or a header total that differs from them."""
    return _la.payment_detail_consistency(Warehouse(spark, data_dir).payment_lines())


def connection_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection numbers listed with more than one status."""
    return _la.connection_status_conflicts(Warehouse(spark, data_dir).raw("water_connections"))


def expense_ratio_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and year: spending against collections."""
    wh = Warehouse(spark, data_dir)
    return _la.expense_ratio_by_tenant(wh.expense_records(), wh.monthly_ledger())


def tenant_id_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing tenant ids without a survey user and survey tenant ids without billing."""
    wh = Warehouse(spark, data_dir)
    docs = [wh.raw(t) for t in ("demands", "payments", "water_connections", "tenant_expenses")]
    return _la.tenant_id_unmatched(docs, wh.user_tenants())


def consumer_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment detail: days from the end of the billed period to payment."""
    wh = Warehouse(spark, data_dir)
    return _la.consumer_payment_delay(wh.payment_lines(), wh.bill_lines())


def approx_consumers_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct consumers charged per tenant (sketch, exact when small)."""
    return _la.approx_consumers_per_tenant(Warehouse(spark, data_dir).demand_lines())


# Survey analyses

def user_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field user and month: submissions by form and active days."""
    return _sa.user_monthly_activity(Warehouse(spark, data_dir).dedup_encounters())


def ward_supply_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and reporting month: log books, mean supply days, goal share."""
    return _sa.ward_supply_monthly(Warehouse(spark, data_dir).supply_log_fact())


def district_supply_goal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and month: wards reporting and wards meeting the 27-day goal."""
    return _sa.district_supply_goal_rate(Warehouse(spark, data_dir).supply_log_fact())


def water_quality_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water test readings outside their printed limit."""
    return _sa.water_quality_exceedances(Warehouse(spark, data_dir).water_quality_readings())


def water_quality_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, month and parameter: tests and reading statistics."""
    return _sa.water_quality_monthly_trend(Warehouse(spark, data_dir).water_quality_readings())


def meeting_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and month: committee and community meetings and attendance."""
    wh = Warehouse(spark, data_dir)
    return _sa.meeting_attendance_summary(wh.committee_meeting_fact(), wh.community_meeting_fact())


def women_participation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and year: share of committee attendees who were women."""
    return _sa.women_participation_rate(Warehouse(spark, data_dir).committee_meeting_fact())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in the reporting range in which a log-book filer filed none."""
    return _sa.reporting_gaps(Warehouse(spark, data_dir).supply_log_fact(),
                              REPORTING_FIRST_MONTH, REPORTING_LAST_MONTH)


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions entered more than 30 days after the date they report on."""
    return _sa.late_submissions(Warehouse(spark, data_dir).dedup_encounters(), LATE_THRESHOLD_DAYS)


def duplicate_submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and form: rows received, kept and removed by deduplication."""
    wh = Warehouse(spark, data_dir)
    return _sa.duplicate_submission_audit(wh.normalize_encounters(), wh.dedup_encounters())


def orphan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated submissions whose subject is not registered."""
    wh = Warehouse(spark, data_dir)
    return _sa.orphan_encounters(wh.dedup_encounters(), wh.raw("subjects"))


def voided_activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form: kept rows that are voided or of unknown voided state."""
    return _sa.voided_activity_audit(Warehouse(spark, data_dir).dedup_encounters())


def approx_supply_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th and 50th percentile of days with water per district."""
    return _sa.approx_supply_days_quantiles(Warehouse(spark, data_dir).supply_log_fact())


def scorecard_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per tier of each service score."""
    return _sa.scorecard_tier_distribution(Warehouse(spark, data_dir).service_scorecard())


def district_scorecard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: scored users, mean total score and full-marks users."""
    wh = Warehouse(spark, data_dir)
    return _sa.district_scorecard_rollup(wh.service_scorecard(), wh.user_tenants())


def roster_unreported_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rostered district and block: logins that never reported."""
    return _sa.roster_unreported_wards(Warehouse(spark, data_dir).roster_coverage())


# Utilities: flattening and incremental locations

def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level observation key of the submissions as a text column, by submission id."""
    return _flatten.flatten_json(Warehouse(spark, data_dir).raw("encounters"), "observations", "ID")


def location_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment against a target already loaded from the same subjects (a nightly rerun)."""
    wh = Warehouse(spark, data_dir)
    return _dim.location_increment(wh.raw("subjects"), wh.location_changes())


def location_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the location dimension, append this run's locations to it, and read it back."""
    wh = Warehouse(spark, data_dir)
    target = _storage.new_run_dir(spark, "location_backfill") + "/location_dimension"
    wh.location_dimension().drop("block_level").write.mode("errorifexists").parquet(target)
    _builds.location_backfill_append(spark, data_dir, target, wh.params)
    return spark.read.parquet(target)


def location_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load into an empty store, then a rerun merge; returns the stored table."""
    out = _storage.new_run_dir(spark, "location_changes_upsert")
    _builds.location_upsert_build(spark, data_dir, out, "load-1")
    return _builds.location_upsert_build(spark, data_dir, out, "load-2")


# Checks

RAW_NOT_NULL = {
    "encounters": ["ID", "Subject_ID", "audit"],
    "subjects": ["ID", "Subject_type", "audit"],
    "roster": ["display_name", "survey_username"],
    **{t: ["data", "load_id", "loaded_at"] for t in BILLING_TABLES},
}
RAW_UNIQUE = {"encounters": "ID", "subjects": "ID", "roster": "survey_username",
              **{t: "load_id" for t in BILLING_TABLES}}


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the identifying columns of every raw table."""
    wh = Warehouse(spark, data_dir)
    return _union([_q.check_not_null(wh.raw(t), t, cols) for t, cols in RAW_NOT_NULL.items()])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated identifiers in every raw table."""
    wh = Warehouse(spark, data_dir)
    return _union([_q.check_unique(wh.raw(t), t, c) for t, c in RAW_UNIQUE.items()])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-book day counts outside 0-31."""
    log = Warehouse(spark, data_dir).supply_log_fact()
    return _union([_q.check_range(log, "supply_log_fact", "days_no_water", 0, 31),
                   _q.check_range(log, "supply_log_fact", "days_with_water", 0, 31)])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared rules over the fact and mart tables built from this folder.

    The located submissions and the ledger are stored first, since several tables read them.
    """
    wh = Warehouse(spark, data_dir)
    out = _storage.new_run_dir(spark, "report")
    for name, folder in (("form_base", "encounter_type"), ("monthly_ledger", None)):
        _storage.write_table(getattr(wh, name)(), out, name, "report", folder)
        wh.provide(name, _storage.read_table(spark, out, name, keep_folder=True))
    rules = _q.declared_rules()
    tables = {t: getattr(wh, t)() for t in {r.table for r in rules}}
    return _q.quality_report(spark, tables, rules)


# Quarantine

def billing_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows whose document cannot be read, with the first reason."""
    wh = Warehouse(spark, data_dir)
    return _qa.billing_document_quarantine({t: wh.raw(t) for t in BILLING_TABLES})


def survey_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose JSON, timestamps or numbers cannot be read, with the reason."""
    wh = Warehouse(spark, data_dir)
    return _qa.survey_record_quarantine(wh.raw("encounters"), wh.raw("subjects"))


# Builds (write under the session's shared checkpoint folder)

def survey_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 14 survey tables; returns rows written per table."""
    return _builds.survey_star_build(spark, data_dir, _storage.new_run_dir(spark, "survey_star"))


def billing_ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 8 billing tables; returns rows written per table."""
    return _builds.billing_ledger_build(spark, data_dir,
                                        _storage.new_run_dir(spark, "billing_ledger"))


def nightly_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 24 warehouse tables and the quality report; returns rows per table."""
    try:
        return _builds.nightly_rebuild(spark, data_dir, _storage.new_run_dir(spark, "nightly"))
    except _builds.QualityGateFailed as failed:  # all tables are written; the report is stored beside them
        return failed.counts


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, then return the stored report of the declared rules over that run."""
    out = _storage.new_run_dir(spark, "nightly")
    try:
        _builds.nightly_rebuild(spark, data_dir, out)
    except _builds.QualityGateFailed as failed:
        return spark.read.parquet(failed.report_path)
    return _storage.read_table(spark, out, "quality_report")


# Streams (run until the available input is consumed, then read the result)

def _published(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write a table's new version, which readers take from then on, and read it back."""
    root = _storage.new_run_dir(spark, table)
    _storage.write_table(df, root, table, "1")
    return _storage.read_table(spark, root, table)


def ward_month_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and month: submissions by form, days with water, charges and payments."""
    wh = Warehouse(spark, data_dir)
    return _published(spark, _places.ward_month_overview(
        wh.dedup_encounters(), wh.raw("subjects"), _la.tenant_collection_rate(wh.monthly_ledger())), "ward_month_overview")


def unusual_water_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water test readings far from what is usual in their ward."""
    wh = Warehouse(spark, data_dir)
    return _places.unusual_water_readings(wh.dedup_encounters(), wh.raw("subjects"))


def payment_bill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with the bill it paid, or the consumer's latest earlier bill."""
    wh = Warehouse(spark, data_dir)
    return _match.payment_bill_matches(wh.raw("payments"), wh.raw("bills"))


def roster_login_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rostered logins with the login that files surveys, mistyped ones included."""
    wh = Warehouse(spark, data_dir)
    return _match.roster_login_matches(wh.raw("roster"), wh.normalize_encounters())


def connection_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status each water connection had from when to when."""
    wh = Warehouse(spark, data_dir)
    return _published(spark, _match.connection_status_history(wh.raw("water_connections")), "connection_status_history")


def encounters_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated submissions maintained by a stream over the encounter files."""
    out = _storage.new_run_dir(spark, "encounters_stream")
    _stream.encounters_stream_dedup(spark, stream_path(data_dir, "encounters"), out, f"{out}/_checkpoint")
    return _stream.read_dedup(spark, out)


def payments_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paid side of the ledger maintained by a stream over payment files."""
    out = _storage.new_run_dir(spark, "payments_stream")
    _stream.payments_stream_ledger(spark, stream_path(data_dir, "payments"), out, f"{out}/_checkpoint")
    return _stream.read_paid_ledger(spark, out)


def supply_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply log fact maintained by a stream over the encounter files."""
    out = _storage.new_run_dir(spark, "supply_log_stream")
    wh = Warehouse(spark, data_dir)
    _stream.supply_log_stream(spark, stream_path(data_dir, "encounters"), wh.raw("subjects"), out,
                              f"{out}/_checkpoint")
    return _stream.read_supply_log(spark, out)


def demand_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand: what payments cover of it, oldest charge first, what is open, and when it was settled."""
    wh = Warehouse(spark, data_dir)
    return _la.demand_settlement(wh.raw("demands"), _payment_lines(wh.raw("payments"), with_load=True))


def ledger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and month: how documents loaded after the month closed changed charges and payments."""
    wh = Warehouse(spark, data_dir)
    return _la.ledger_restatement(wh.raw("demands"), wh.raw("payments"))


def user_travel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' moves between consecutive submissions, marking those too fast to be real."""
    return _sa.user_travel_audit(Warehouse(spark, data_dir).dedup_encounters())


def service_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly service figures at every level from the whole area down to the ward."""
    wh = Warehouse(spark, data_dir)
    return _places.service_drilldown(wh.dedup_encounters(), wh.raw("subjects"))


def consumer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water connections grouped into households by shared holders or numbers, and what each household owes."""
    wh = Warehouse(spark, data_dir)
    return _la.consumer_households(wh.raw("water_connections"), demand_settlement(spark, data_dir))


def charge_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges paired with their payments by a stream over the files of both."""
    out = _storage.new_run_dir(spark, "charge_payment_stream")
    use_utc(spark)
    _stream.charge_payment_stream(spark, stream_path(data_dir, "demands"), stream_path(data_dir, "payments"), out, f"{out}/_checkpoint")
    return _stream.read_charge_payments(spark, out)


def submission_nearest_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which ward each submission was really made, by the nearest ward centre."""
    wh = Warehouse(spark, data_dir)
    return _places.submission_nearest_ward(wh.dedup_encounters(), wh.raw("subjects"))

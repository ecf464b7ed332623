"""Hand-worked cases: small made-up inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests import builders as b
from wardflow.operators import billing, dimensions, facts, marts, surveys
from wardflow.operators.flatten import flatten_json


def _base(spark, enc_rows, subj_rows):
    enc = b.encounters_df(spark, enc_rows)
    subj = b.subjects_df(spark, subj_rows)
    dedup = surveys.dedup_encounters(surveys.normalize_encounters(enc))
    return dimensions.form_base(dedup, surveys.normalize_subjects(subj),
                                dimensions.subject_bridge(subj))


def test_change_type(spark):
    rows = [b.encounter("e1", modified_at="2024-03-01T10:00:00.000Z"),
            b.encounter("e2", modified_at="2024-03-02T10:00:00.000Z"),
            b.encounter("e3", modified_at="2024-02-01T10:00:00Z"),
            b.encounter("e4", modified_at=None)]
    got = dict(surveys.normalize_encounters(b.encounters_df(spark, rows))
               .select("id", "op_type").collect())
    assert got == {"e1": "C", "e2": "U", "e3": "NA", "e4": "NA"}


def test_dedup_laws(spark):
    obs = {"Reporting Year": 2024, "Reporting month": "Feb"}
    same_later = '{"Reporting month": "Feb",   "Reporting Year": 2024}'
    rows = [
        # same content, different ids and subjects: one row, the latest
        b.encounter("a1", subject_id="s1", observations=obs,
                    created_at="2024-03-01T10:00:00.000Z", modified_at="2024-03-01T10:00:00.000Z"),
        b.encounter("a2", subject_id="s2", observations=same_later,
                    created_at="2024-03-01T11:00:00.000Z", modified_at="2024-03-01T11:00:00.000Z"),
        # same content, one 'C' and one 'U': both stay
        b.encounter("c1", observations={"Reporting Year": 2023, "Reporting month": "Jan"}),
        b.encounter("c2", observations={"Reporting Year": 2023, "Reporting month": "Jan"},
                    modified_at="2024-03-05T10:00:00.000Z"),
        # exact repeated rows: one
        b.encounter("r1", observations={"Reporting Year": 2022}),
        b.encounter("r1", observations={"Reporting Year": 2022}),
    ]
    norm = surveys.normalize_encounters(b.encounters_df(spark, rows))
    dedup = surveys.dedup_encounters(norm)
    ids = sorted(r.id for r in dedup.collect())
    assert ids == ["a2", "c1", "c2", "r1"]
    again = surveys.dedup_encounters(dedup.drop("row_number"))
    assert sorted(r.id for r in again.collect()) == ids
    assert {r.row_number for r in dedup.collect()} == {1}


def test_null_modification_counts_as_latest(spark):
    rows = [b.encounter("x1", observations={"Remarks": "same"}, modified_at=None,
                        created_at="2024-01-01T00:00:00.000Z"),
            b.encounter("x2", observations={"Remarks": "same"}, modified_at=None,
                        created_at="2024-01-02T00:00:00.000Z")]
    dedup = surveys.dedup_encounters(surveys.normalize_encounters(b.encounters_df(spark, rows)))
    assert [r.id for r in dedup.collect()] == ["x1"]


def test_block_level_keeps_space(spark):
    subj = b.subjects_df(spark, [b.subject("s1", ward=None, block="B")])
    dim = dimensions.location_dimension(dimensions.location_changes(subj), "run", dt.datetime(2025, 1, 1))
    assert dim.select("block_level").first()[0] == "B "


def test_month_lengths(spark):
    rows = [b.encounter("l1", observations={"Reporting Year": 2024, "Reporting month": "Feb",
                                            "For how many days was water not supplied in the ward": 2}),
            b.encounter("l2", observations={"Reporting Year": 2100, "Reporting month": "Feb",
                                            "For how many days was water not supplied in the ward": "2"}),
            b.encounter("l3", observations={"Reporting Year": 2024, "Reporting month": "feb"})]
    fact = facts.supply_log_fact(_base(spark, rows, [b.subject("s1")]))
    got = {(r.reporting_year, r.reporting_month): (r.total_days_in_month, r.days_with_water,
                                                   r.met_27_days_goal) for r in fact.collect()}
    assert got[(2024, "Feb")] == (29, 27, "Yes")
    assert got[(2100, "Feb")] == (28, 26, "No")
    assert got[(2024, "feb")] == (None, None, "No")
    dates = {r.reporting_month: r.meeting_date for r in fact.collect()}
    assert dates["feb"] == dt.date(2024, 1, 1)


def test_unknown_subject_drops_from_fact(spark):
    rows = [b.encounter("o1", subject_id="nobody",
                        observations={"Reporting Year": 2024, "Reporting month": "Mar"})]
    assert facts.supply_log_fact(_base(spark, rows, [b.subject("s1")])).count() == 0
    dedup = surveys.dedup_encounters(surveys.normalize_encounters(b.encounters_df(spark, rows)))
    assert marts.task_matrix(dedup).count() == 1


def test_repeated_subject_gives_n_squared_rows(spark):
    rows = [b.encounter("d1", observations={"Reporting Year": 2024, "Reporting month": "Mar"})]
    fact = facts.supply_log_fact(_base(spark, rows, [b.subject("s1"), b.subject("s1")]))
    assert fact.count() == 4


def test_community_meeting_band_and_photos(spark):
    rows = [b.encounter("j1", form="Jal Chaupal", observations={
        "Date of jal chaupal": "2024-02-10T00:00:00.000Z",
        "How many participants attended the meeting": "More than 80",
        "How many women participants attended the meeting": "12"})]
    r = facts.community_meeting_fact(_base(spark, rows, [b.subject("s1")]), "run").first()
    assert (r.num_participants, r.num_women_participants) == (80, 12)
    assert r.photos_jal_chaupal == [None, None]
    assert (r.meeting_date, r.reporting_month, r.meeting_month) == (dt.date(2024, 2, 10), 2, "Feb")


def test_committee_meeting_photos(spark):
    rows = [b.encounter("w1", form="WIMC meeting", observations={"Date of WIMC meeting": "2024-02-10"}),
            b.encounter("w2", form="WIMC meeting", observations={
                "Date of WIMC meeting": "2024-02-11",
                "Take a picture of the meeting WIMC when there is maximum attendance": "p.jpg"})]
    got = {r.encounter_id: r.photos for r in
           facts.committee_meeting_fact(_base(spark, rows, [b.subject("s1")]), "run").collect()}
    assert got == {"w1": None, "w2": ["p.jpg"]}


def test_water_quality_nine_rows(spark):
    rows = [b.encounter("q1", form="Water Quality testing",
                        observations={"PH": 7.2, "Date of testing": "2024-02-10"})]
    fact = facts.water_quality_fact(_base(spark, rows, [b.subject("s1")]), "run")
    values = [r[0] for r in fact.select(facts.READING_COL).collect()]
    assert len(values) == 9
    assert sorted(v for v in values if v is not None) == [0.0, 7.2]
    assert values.count(None) == 7


def test_epoch_rules(spark):
    bills = b.documents_df(spark, [{"id": "b1", "billDate": 1706745599999,
                                    "billDetails": [{"id": "d1", "amount": "10.5",
                                                     "toPeriod": 1706745599999}]}])
    line = billing.bill_lines(bills).first()
    assert line.billtoperiod == dt.datetime(2024, 2, 1, 0, 0, 0)
    assert line.billamount == Decimal("10.5000")
    demands = b.documents_df(spark, [{"id": "x", "taxPeriodTo": 1706745599999,
                                      "demandDetails": [{"id": "1", "taxAmount": 1}]}])
    assert billing.demand_lines(demands).first().demandtodate == dt.date(2024, 1, 31)


def test_child_arrays(spark):
    demands = b.documents_df(spark, [
        {"id": "three", "demandDetails": [{"id": "1"}, {"id": "2"}, {"id": "3"}]},
        {"id": "quoted", "demandDetails": '[{"id": "q", "taxAmount": "7"}]'},
        {"id": "empty", "demandDetails": []},
        {"id": "missing"},
        {"id": "null", "demandDetails": None}])
    got = [(r.demandid, r.demanddetailid) for r in billing.demand_lines(demands).collect()]
    assert sorted(got) == [("quoted", "q"), ("three", "1"), ("three", "2"), ("three", "3")]


def test_tenant_id(spark):
    log = spark.createDataFrame(
        [("u1", dt.datetime(2024, 1, 1), "North Side", "B1", "Old Town", "W07")],
        "username string, created_at_timestamp timestamp_ntz, district_name string, "
        "block_name string, gp_name string, ward_name string")
    r = marts.user_tenants(log).first()
    assert (r.ward_code, r.tenantid) == ("wah", "br.north sideb1oldtownwah")


def _ledger(spark, payment_details):
    demands = b.documents_df(spark, [{"id": "dm1", "tenantId": "t1", "consumerCode": "c1",
                                      "taxPeriodTo": 1706745599999,
                                      "demandDetails": [{"id": "dd1", "taxAmount": 100}]}])
    payments = b.documents_df(spark, [{"id": "p1", "tenantId": "t1", "totalAmountPaid": 60,
                                       "transactionDate": 1707566400000,
                                       "paymentDetails": payment_details}])
    holders = b.documents_df(spark, [{"connectionNo": "c1", "status": "Active",
                                      "connectionHolders": [{"name": "a"}, {"name": "b"}]}])
    tenants = spark.createDataFrame([("u1", "t1")], "username string, tenantid string")
    return marts.monthly_ledger(billing.payment_lines(payments), billing.demand_lines(demands),
                                billing.connection_holders(holders), tenants)


def test_ledger_one_month(spark):
    rows = _ledger(spark, [{"id": "pd1", "bill": {"consumerCode": "c1"}}]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.reporting_month, r.reporting_year, r.status, r.username) == ("January", 2024, "Active", "u1")
    assert (r.total_amount_due, r.total_amount_paid) == (Decimal(100), Decimal(60))
    assert (r.total_advance, r.total_arrears) == (Decimal(-40), Decimal(40))
    assert r["माह"] == "01 - January  "


def test_ledger_counts_header_total_per_detail(spark):
    details = [{"id": "pd1", "bill": {"consumerCode": "c1"}},
               {"id": "pd2", "bill": {"consumerCode": "c1"}}]
    assert _ledger(spark, details).first().total_amount_paid == Decimal(120)


def test_income_vs_expense_labels(spark):
    ledger = _ledger(spark, [{"id": "pd1", "bill": {"consumerCode": "c1"}}])
    expenses = billing.expense_records(b.documents_df(spark, [
        {"tenantId": "t1", "toDate": "2024-02-01", "totalExpenditure": 30}]))
    r = marts.income_vs_expense(ledger, expenses).first()
    assert (r.meeting_date, r.total_expenditure, r.total_amount_paid, r["माह"]) == (
        dt.date(2024, 2, 1), Decimal(30), Decimal(60), "Unknown")
    sept = spark.createDataFrame(
        [("t1", "c9", dt.date(2024, 9, 30), "September", 2024, Decimal(5), "u1")],
        "tenantid string, consumercode string, meeting_date date, reporting_month string, "
        "reporting_year int, total_amount_paid decimal(34,4), username string")
    r2 = marts.income_vs_expense(sept, expenses.limit(0)).first()
    assert (r2.meeting_date, r2["माह"]) == (dt.date(2024, 10, 1), "09 - September")


def test_roster_catchment_parts(spark):
    roster = b.roster_df(spark, [("Someone", "N", None, "A, B")])
    tenants = spark.createDataFrame([], "username string, tenantid string, ward_code string")
    r = marts.roster_coverage(roster, tenants).first()
    assert (r.district_name, r.block_name, r.gp_name, r.ward_name) == ("a", "b", "", "")
    assert (r.survey_username, r.data_received) == ("someone", "NO")


def test_meeting_tiers(spark):
    counts = spark.createDataFrame([(1,), (2,), (4,), (5,)], "n int")
    got = [r[0] for r in counts.select(marts._meeting_tier(F.col("n"))).collect()]
    assert got == [0.0, 0.5, 0.5, 1.0]


def test_flatten_names(spark):
    df = spark.createDataFrame([("1", '{"a/b": "x"}'), ("2", '{"C d": 5}')], "id string, j string")
    out = flatten_json(df, "j", "id")
    assert out.columns == ["id", "c_d", "a_b"] or out.columns == ["id", "a_b", "c_d"]
    got = {r.id: (r.a_b, r.c_d) for r in out.collect()}
    assert got == {"1": ("x", None), "2": (None, "5")}


def test_location_increment_is_inclusive(spark):
    subj = b.subjects_df(spark, [
        b.subject("s1", ward="W01", modified_at="2024-01-01T00:00:00.000Z"),
        b.subject("s2", ward="W02", modified_at="2024-02-01T00:00:00.000Z"),
        b.subject("s3", ward="W03", modified_at="2024-03-01T00:00:00.000Z")])
    existing = dimensions.location_changes(subj.where(F.col("ID") != "s3")).where(
        F.col("ward_name") == "W02")
    inc = dimensions.location_increment(subj, existing)
    assert sorted(r.ward_name for r in inc.collect()) == ["W02", "W03"]
    empty = existing.limit(0)
    assert dimensions.location_increment(subj, empty).count() == 3


def test_ledger_options(spark):
    details = [{"id": "pd1", "totalAmountPaid": 60, "bill": {"consumerCode": "c1"}},
               {"id": "pd2", "totalAmountPaid": 0, "bill": {"consumerCode": "c1"}}]
    demands = b.documents_df(spark, [{"id": "dm1", "tenantId": "t1", "consumerCode": "c1",
                                      "taxPeriodTo": 1706745599999,
                                      "demandDetails": [{"id": "dd1", "taxAmount": 100}]}])
    payments = b.documents_df(spark, [{"id": "p1", "tenantId": "t2", "totalAmountPaid": 60,
                                       "transactionDate": 1707566400000,
                                       "paymentDetails": details}])
    holders = b.documents_df(spark, [])
    tenants = spark.createDataFrame([], "username string, tenantid string")
    args = (billing.payment_lines(payments), billing.demand_lines(demands),
            billing.connection_holders(holders), tenants)
    default = marts.monthly_ledger(*args).collect()
    assert [(r.tenantid, r.total_amount_paid) for r in default] == [("t1", Decimal(120))]
    fixed = marts.monthly_ledger(*args, join_on_tenant=True, paid_from_details=True).collect()
    assert sorted((r.tenantid, r.total_amount_paid, r.total_amount_due) for r in fixed) == [
        ("t1", Decimal(0), Decimal(100)), ("t2", Decimal(60), Decimal(0))]
    labels = marts.income_vs_expense(marts.monthly_ledger(*args), billing.expense_records(
        b.documents_df(spark, [])), true_month_labels=True).collect()
    assert [r["माह"] for r in labels] == ["01 - January"]

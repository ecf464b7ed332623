"""Hand-worked cases of the ledger and survey analyses; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from tests import builders as b
from wardflow.operators import billing, ledger_analytics, marts, surveys, survey_analytics
from wardflow.plans import jobs

DAY = dt.date


def _ms(year, month, day):
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _demand(id, consumer, until, *amounts, tenant="t1"):
    return {"id": id, "tenantId": tenant, "consumerCode": consumer, "status": "ACTIVE", "taxPeriodTo": until and _ms(*until),
            "auditDetails": {"lastModifiedTime": 1},
            "demandDetails": [{"id": f"{id}-{i}", "taxAmount": a} for i, a in enumerate(amounts)]}


def _payment(id, consumer, on, *amounts, tenant="t1"):
    return {"id": id, "tenantId": tenant, "totalAmountPaid": sum(amounts), "transactionDate": on and _ms(*on),
            "paymentDetails": [{"id": f"{id}-{i}", "totalAmountPaid": a, "bill": {"consumerCode": consumer}}
                               for i, a in enumerate(amounts)]}


def test_settlement_covers_the_oldest_charge_first(spark):
    demands = b.documents_df(spark, [
        _demand("d1", "c1", (2024, 1, 31), 60, 40), _demand("d2", "c1", (2024, 2, 29), 100),
        _demand("d3", "c1", (2024, 3, 31), 100), _demand("d4", "c1", None, -5),
        _demand("n1", None, (2024, 1, 31), 10), _demand("n2", None, (2024, 1, 31), 10),
        _demand("s1", "c2", (2024, 1, 31), 10), _demand("u1", "c3", (2024, 1, 31), 10)])
    paid = _payment("p1", "c1", (2024, 2, 3), 100)
    payments = b.documents_df(spark, [
        paid, paid, _payment("p2", "c1", (2024, 3, 3), 50), _payment("p3", "c1", (2024, 4, 3), 70),
        _payment("p4", None, (2024, 1, 1), 500), _payment("p5", "c2", (2023, 12, 1), 400), _payment("p6", "c2", (2024, 5, 1), 1)])
    got = {r.demandid: (int(r.charged), int(r.settled), int(r.open_amount), r.settled_on)
           for r in ledger_analytics.demand_settlement(demands, billing.payment_lines(payments, with_load=True)).collect()}
    assert got == {
        "d1": (100, 100, 0, DAY(2024, 2, 3)), "d2": (100, 100, 0, DAY(2024, 4, 3)), "d3": (100, 20, 80, None),
        "d4": (0, 0, 0, None), "n1": (10, 0, 10, None), "n2": (10, 0, 10, None),
        "s1": (10, 10, 0, DAY(2023, 12, 1)), "u1": (10, 0, 10, None)}


def test_restatement_splits_at_the_close(spark):
    # Documents are loaded on 1 January 2024: November closes at that day's start, December later.
    demands = b.documents_df(spark, [_demand("d1", "c1", (2023, 11, 30), 10, 5), _demand("d2", "c1", (2023, 12, 31), 7),
                                     _demand("d3", "c1", (2023, 12, 31)), _demand("d4", "c1", None, 9)])
    payments = b.documents_df(spark, [_payment("p1", "c1", (2023, 12, 31), 3, 4), _payment("p2", "c1", (2024, 1, 2), 2)])
    got = {(r.tenantid, r.month_start): tuple(map(int, r[2:]))
           for r in ledger_analytics.ledger_restatement(demands, payments).collect()}
    assert got == {("t1", DAY(2023, 11, 1)): (0, 15, 0, 14, 2), ("t1", DAY(2023, 12, 1)): (7, 7, 2, 2, 0)}


def test_travel_between_submissions(spark):
    def seen(id, at, x, y, user="u1"):
        row = b.encounter(id, user=user, observations={"Remarks": id})
        return row | {"Encounter_date_time": at, "Encounter_location": f'{{"x": {x}, "y": "{y}"}}'}

    rows = [seen("a", "2024-01-31T23:00:00.000Z", 85, 25), seen("b", "2024-02-01T01:00:00.000Z", 85, 26),
            seen("c", "2024-02-01T01:00:00.000Z", 85, 27), seen("d", "2024-04-01T01:00:00.000Z", 85, 27),
            seen("e", "2024-04-02T01:00:00.000Z", 185, 27), seen("f", "2024-04-01T01:00:00.000Z", 85, 27, user="U1")]
    dedup = surveys.dedup_encounters(surveys.normalize_encounters(b.encounters_df(spark, rows)))
    got = {r.id: r for r in survey_analytics.user_travel_audit(dedup).collect()}
    degree = 6371 * math.pi / 180
    assert {k: (r.previous_id, r.implausible) for k, r in got.items()} == {"b": ("a", False), "c": ("b", True), "d": ("c", False)}
    assert math.isclose(got["b"].distance_km, degree, rel_tol=1e-9) and math.isclose(got["b"].speed_kmh, degree / 2, rel_tol=1e-9)
    assert got["c"].speed_kmh is None and got["d"].distance_km == 0
    slow = survey_analytics.user_travel_audit(dedup, max_kmh=50).where("id = 'b'").first()
    assert slow.implausible


def _ledger(spark, rows):
    """Rows of (consumer, year, month, due, paid)."""
    return spark.createDataFrame(
        [("t1", c, DAY(y, 1, 1), m, y, Decimal(due), Decimal(paid), Decimal(due - paid)) for c, y, m, due, paid in rows],
        "tenantid string, consumercode string, meeting_date date, reporting_month string, reporting_year int, "
        "total_amount_due decimal(24,4), total_amount_paid decimal(24,4), total_arrears decimal(24,4)")


def test_balance_and_arrears(spark):
    ledger = _ledger(spark, [
        ("c1", 2023, "November", 10, 0), ("c1", 2023, "December", 10, 4), ("c1", 2024, "January", 10, 0),
        ("c1", 2024, "January", 10, 0),  # a repeated key counts once
        ("gap", 2023, "October", 10, 0), ("gap", 2023, "December", 10, 3), ("paid", 2023, "October", 10, 0), ("paid", 2023, "November", 5, 15)])
    balance = {(r.consumercode, r.reporting_month): int(r.balance)
               for r in ledger_analytics.consumer_running_balance(ledger).collect()}
    assert balance == {("c1", "November"): 10, ("c1", "December"): 16, ("c1", "January"): 26, ("gap", "October"): 10,
                       ("gap", "December"): 17, ("paid", "October"): 10, ("paid", "November"): 0}
    aging = {r.consumercode: (r.last_month, r.open_months, int(r.open_arrears))
             for r in ledger_analytics.arrears_aging(ledger).collect()}
    assert aging == {"c1": (DAY(2024, 1, 1), 3, 26), "gap": (DAY(2023, 12, 1), 1, 7), "paid": (DAY(2023, 11, 1), 0, 0)}


def test_scorecard_scores_and_look_back(spark):
    """On 1 January 2025, log books count from 5 July 2024 and all else from 1 July 2024."""
    in_time, early = DAY(2024, 7, 1), DAY(2024, 6, 30)
    supply = spark.createDataFrame(
        [("full", DAY(2024, 7, 5), 27, 3), ("half", DAY(2024, 9, 1), 18, 12), ("old", DAY(2024, 7, 4), 30, 0)],
        "username string, meeting_date date, days_with_water int, days_no_water int")

    def visits(rows):
        return spark.createDataFrame([(f"{u}{i}", u, day) for u, day, n in rows for i in range(n)],
                                     "encounter_id string, username string, meeting_date date")

    paid = spark.createDataFrame([("full", in_time, 50, 100), ("half", in_time, 25, 100), ("half", early, 100, 100)],
                                 "username string, meeting_date date, total_amount_paid int, total_amount_due int")
    activity = marts.fact_activity(
        supply, visits([("full", in_time, 9), ("half", early, 9)]), visits([("full", in_time, 5), ("half", in_time, 4)]),
        visits([("full", in_time, 5), ("half", in_time, 1), ("half", early, 4)]), visits([("full", in_time, 2)]))
    card = marts.service_scorecard(activity, paid, DAY(2025, 1, 1))
    names = [marts.SCORE_COLUMNS[c] for c in (*marts.SCORE_NAMES, "total_score", "quality_tests", "tank_cleanings")]
    got = {r["username"]: tuple(r[c] for c in names) for r in card.collect()}
    assert got == {"full": (1.0, 1.0, 1.0, 1.0, 1.0, 5.0, 1, 2), "half": (0.5, 0.0, 0.5, 0.0, 0.5, 1.5, 0, 0)}


def test_demand_analyses_read_demands_once(spark, sf0001):
    for job in (jobs.demands_without_bills, jobs.bill_demand_reconciliation, jobs.demand_settlement):
        leaves = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().collectLeaves()
        assert leaves.size() == 2, job.__name__


def test_collections_and_spending_by_tenant(spark):
    """A ledger whose rows repeat per user and status, as the real one's do."""
    ledger = spark.createDataFrame([
        (t, c, 2024, m, DAY(2024, 5, 1), Decimal(due), Decimal(paid), Decimal(due - paid), user) for t, c, m, due, paid, user in [
            ("t1", "c1", "May", 100, 40, "u1"), ("t1", "c1", "May", 100, 40, "u2"), ("t1", "c2", "May", 100, 110, "u1"),
            ("t1", "c1", "June", 0, 30, "u1"), ("t2", "c9", "May", 0, 0, None), (None, "c8", "May", 10, 5, None)]],
        "tenantid string, consumercode string, reporting_year int, reporting_month string, meeting_date date, total_amount_due decimal(24,4), "
        "total_amount_paid decimal(24,4), total_arrears decimal(24,4), username string")
    rates = {(r.tenantid, r.reporting_month): (r.total_due, r.total_paid, r.consumers, r.collection_rate)
             for r in ledger_analytics.tenant_collection_rate(ledger).collect()}
    assert rates == {("t1", "May"): (200, 150, 2, 0.75), ("t1", "June"): (0, 30, 1, None), ("t2", "May"): (0, 0, 1, None), (None, "May"): (10, 5, 1, 0.5)}
    assert [(r.consumercode, r.reporting_month, r.total_amount_paid) for r in ledger_analytics.unmatched_payments(ledger).collect()] == [("c1", "June", 30)]
    expenses = spark.createDataFrame([("t1", DAY(2024, 2, 1), Decimal(60)), ("t1", DAY(2024, 3, 1), Decimal(30)), ("t1", DAY(2023, 3, 1), Decimal(7)),
                                      (None, DAY(2024, 3, 1), Decimal(1))], "tenantid string, todate date, totalexpenditure decimal(24,4)")
    ratios = {(r.tenantid, r.year): (r.expenditure, r.collected, r.ratio) for r in ledger_analytics.expense_ratio_by_tenant(expenses, ledger).collect()}
    assert ratios == {("t1", 2024): (90, 180, 0.5), ("t1", 2023): (7, 0, None), ("t2", 2024): (0, 0, None), (None, 2024): (1, 5, 0.2)}


def test_scores_by_district(spark):
    total = marts.SCORE_COLUMNS["total_score"]
    scores = spark.createDataFrame([("u1", 5.0), ("u2", 2.0), ("u3", 3.5), ("gone", 1.0)], f"username string, `{total}` double")
    tenants = spark.createDataFrame([("u1", "north"), ("u2", "north"), ("u3", None)], "username string, district_name string")
    got = {r.district_name: tuple(r)[1:] for r in survey_analytics.district_scorecard_rollup(scores, tenants).collect()}
    assert got == {"north": (2, 3.5, 1), None: (2, 2.25, 0)}


def test_task_grid_marks_forms_by_user_and_day(spark):
    rows = spark.createDataFrame([("u1", DAY(2024, 3, 9), "WIMC meeting"), ("u1", DAY(2024, 3, 9), "Tank Cleaning"), ("u1", DAY(2024, 3, 9), "Tank Cleaning"),
                                  ("u1", DAY(2024, 4, 1), "Log book record"), (None, DAY(2024, 3, 9), "Jal Chaupal"), ("u2", None, "Jal Chaupal"),
                                  ("u3", DAY(2023, 12, 31), "Household survey")], "username string, meeting_date date, encounter_type string")
    got = {tuple(r)[:4]: "".join(v[0] for v in tuple(r)[4:]) for r in marts.task_matrix(rows).collect()}
    assert got == {(DAY(2024, 3, 9), "u1", 2024, "Mar"): "YNNNY", (DAY(2024, 4, 1), "u1", 2024, "Apr"): "NNYNN",
                   (DAY(2024, 3, 9), None, 2024, "Mar"): "NYNNN", (DAY(2023, 12, 31), "u3", 2023, "Dec"): "NNNNN"}

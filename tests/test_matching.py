"""Hand-worked cases of the place and matching analyses; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from decimal import Decimal

from tests import builders as b
from wardflow.operators import ledger_analytics, matching, surveys

UTC = dt.timezone.utc


def _dedup(spark, rows):
    return surveys.dedup_encounters(surveys.normalize_encounters(b.encounters_df(spark, rows)))


def _ms(day, hour=0):
    return int(dt.datetime(2024, 3, day, hour, tzinfo=UTC).timestamp() * 1000)


def test_payments_meet_their_bills(spark):
    def bill(id, consumer, day, hour=0):
        return {"id": id, "consumerCode": consumer, "billDate": _ms(day, hour), "billDetails": []}

    def payment(id, consumer, day, bill=None, *more):
        return {"id": id, "transactionDate": _ms(day), "paymentDetails": [
            {"id": "d", "billId": bill, "totalAmountPaid": a, "bill": {"consumerCode": consumer}} for a in (5, *more)]}

    bills = b.documents_df(spark, [bill("b1", "c", 1), bill("b3", "c", 9), bill("b2", "c", 9), bill("b4", "c", 20), bill("b5", "x", 2),
                                   bill("b5", "x", 4), bill(None, "c", 10), bill("b6", None, 1)])
    payments = b.documents_df(spark, [payment("p1", "c", 10), payment("p2", "c", 9), payment("p3", "c", 8), payment("p4", "c", 2, "b4"),
                                      payment("p5", "x", 3), payment("p6", None, 9), payment("p7", "c", 30, "lost", 9), payment("p7", "c", 30, "lost")])
    got = {r.paymentid: (r.match, r.matched_billid, r.days_after_bill, int(r.amount)) for r in matching.payment_bill_matches(payments, bills).collect()}
    assert got == {"p1": ("latest", "b2", 1, 5), "p2": ("latest", "b2", 0, 5), "p3": ("latest", "b1", 7, 5), "p4": ("named", "b4", -18, 5),
                   "p5": ("none", None, None, 5), "p6": ("none", None, None, 5), "p7": ("latest", "b4", 10, 5)}


def _edits(a, c):
    row = list(range(len(c) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(c, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_mistyped_logins_against_all_pairs(spark):
    draw = random.Random(3)
    rostered = {"".join(draw.choices("ab1é", k=draw.randint(1, 6))) for _ in range(60)}
    filing = {"".join(draw.choices("ab1é", k=draw.randint(1, 6))) for _ in range(12)} | {"worker12345", "fieldhand"}
    rostered |= {"worker1234", "wroker12345", "fieldhands99", "nobody at all"}
    roster = b.roster_df(spark, [(f" {name.upper()}\t", "n", None, None) for name in sorted(rostered)])
    rows = [b.encounter(f"e-{name}-{i}", user=name.title() + " ") for name in filing for i in (0, 1, 1)]
    got = matching.roster_login_matches(roster.select("*"), surveys.normalize_encounters(b.encounters_df(spark, rows))).collect()
    free = filing - rostered
    assert {r.survey_username for r in got} == rostered and len(got) == len(rostered)
    for r in got:
        best = min(((_edits(r.survey_username, f), f) for f in free), default=(9, None))
        want = ("exact", r.survey_username, 0, 2) if r.survey_username in filing else ("close", best[1], best[0], 2) if best[0] <= 2 else ("none", None, None, 0)
        assert tuple(r)[1:] == want


def test_status_history_has_no_gaps(spark):
    statuses = ["Active", "Active", None, None, "Closed", "Active"]
    docs = b.documents_df(spark, [{"id": str(i), "connectionNo": "c", "status": s} for i, s in enumerate(statuses)] + [{"id": "x", "status": "Active"}])
    got = matching.connection_status_history(docs).orderBy("valid_from").collect()
    assert [(r.status, r.valid_from.second, r.valid_to and r.valid_to.second, r.loads) for r in got] == [
        ("Active", 0, 2, 2), (None, 2, 4, 2), ("Closed", 4, 5, 1), ("Active", 5, None, 1)]


def test_households_against_a_plain_search(spark):
    """Holders and numbers are made up; the chain c00-c29 is linked pair by pair."""
    draw = random.Random(7)
    listed = [(f"c{i:02}", f"chain{i}", f" chain{i + 1} ") for i in range(30)] + [(f"c{i:02}", f"chain{i}", None) for i in range(1, 31)]
    listed += [(f"x{draw.randint(0, 40):02}", draw.choice(["", None, f"h{draw.randint(0, 30)}"]), draw.choice([None, " ", f"m{draw.randint(0, 30)}"]))
               for _ in range(60)]
    listed = [(c, h and h.replace("chain", "u"), m and m.replace("chain", "n")) for c, h, m in listed]
    listed += [(f"c{i:02}", None, f"n{i}") for i in range(1, 31)]
    docs = [{"id": str(i), "connectionNo": c, "connectionHolders": [{"uuid": h, "mobileNumber": m}]} for i, (c, h, m) in enumerate(listed)]
    docs += [{"id": "alone", "connectionNo": "z1"}, {"id": "none", "connectionHolders": [{"uuid": "u1"}]}]
    home = {c: c for c, _, _ in listed} | {"z1": "z1"}
    for _ in home:
        for key in (1, 2):
            least = {}
            for row in listed:
                if row[key] and row[key].strip():
                    least[row[key].strip()] = min(least.get(row[key].strip(), "~"), home[row[0]])
            for row in listed:
                if row[key] and row[key].strip():
                    home[row[0]] = min(home[row[0]], least[row[key].strip()])
    settlement = spark.createDataFrame([("c03", Decimal(5)), ("c03", Decimal(2)), ("c09", Decimal(1)), (None, Decimal(9))],
                                       "consumercode string, open_amount decimal(34,4)")
    got = {r.connectionno: tuple(r)[1:] for r in ledger_analytics.consumer_households(b.documents_df(spark, docs), settlement).collect()}
    owed = {"c03": 7, "c09": 1}
    assert home["c30"] == "c00"
    assert got == {c: (h, sum(o == h for o in home.values()), owed.get(c, 0), sum(v for k, v in owed.items() if home[k] == h)) for c, h in home.items()}


def _km(a, c):
    (x, y), (u, v) = ([math.radians(d) for d in p] for p in (a, c))
    half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

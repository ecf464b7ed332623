"""Quarantine, data checks, sketches, incremental locations and plan properties."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import spark_rows
from wardflow.operators.ledger_analytics import approx_consumers_per_tenant
from wardflow.operators.survey_analytics import approx_supply_days_quantiles
from wardflow.plans import builds, jobs, storage


def test_submissions_are_dealt_out_before_they_are_sorted(spark, sf001):
    """One large input file or row group must not become one large sort."""
    kept = jobs.dedup_encounters(spark, sf001)
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "REBALANCE" in plan.rsplit("SortAggregate", 1)[1]


def test_quality_report_has_all_declared_rules(spark, sf001):
    report = jobs.quality_report(spark, sf001)
    rows = report.collect()
    assert len(rows) == 115
    kinds = Counter(r.rule.split(":")[0] for r in rows)
    assert kinds == {"not_null": 83, "type": 22, "range": 9, "unique": 1}
    types = [r for r in rows if r.rule.startswith("type")]
    assert all(r.passed for r in types)


def test_approx_consumers_within_bounds(spark, sf001):
    lines = jobs.demand_lines(spark, sf001)
    exact = dict(lines.where(F.col("consumercode").isNotNull()).groupBy("tenantid")
                 .agg(F.count_distinct("consumercode")).collect())
    est = dict(approx_consumers_per_tenant(lines).collect())
    for tenant, n in exact.items():
        if n < 100:
            assert est[tenant] == n
        else:
            assert abs(est[tenant] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, sf001):
    log = jobs.supply_log_fact(spark, sf001)
    values = {}
    for r in log.where(F.col("days_with_water").isNotNull()).collect():
        values.setdefault(r.district_name, []).append(r.days_with_water)
    for r in approx_supply_days_quantiles(log).collect():
        vals = sorted(values[r.district_name])
        n = len(vals)
        assert r.log_books == n
        for q, got in ((0.1, r.p10), (0.5, r.p50)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_location_upsert_rerun_is_stable(spark, sf001):
    out = tempfile.mkdtemp(prefix="upsert-")
    first = spark_rows(builds.location_upsert_build(spark, sf001, out, "v1"))
    second = builds.location_upsert_build(spark, sf001, out, "v2")
    second_rows = spark_rows(second)
    again = spark_rows(builds.location_upsert_build(spark, sf001, out, "v2"))
    assert Counter(first) == Counter(second_rows) == Counter(again)
    second = storage.read_table(spark, out, "location_changes", "v2")
    assert second.select("location_id").distinct().count() == second.count()
    assert storage.committed_versions(spark, out, "location_changes") == ["v1", "v2"]


def test_ledger_properties(spark, sf001):
    ledger = jobs.monthly_ledger(spark, sf001)
    bad = ledger.where(F.col("total_advance") + F.col("total_arrears") != 0).count()
    assert bad == 0
    card = jobs.service_scorecard(spark, sf001)
    total = card.columns[10]
    assert card.where(~F.col(f"`{total}`").between(0, 5)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(jobs.dedup_encounters(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        c = spark_rows(jobs.dedup_encounters(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(a) == Counter(c)


def test_no_python_evaluation_or_cartesian_product(spark, sf001):
    for name in ("supply_log_fact", "monthly_ledger", "service_scorecard", "income_vs_expense",
                 "water_quality_fact", "reporting_gaps", "arrears_aging"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert marker not in plan, (name, marker)


def test_build_reports_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="build-")
    counts = dict(builds.survey_star_build(spark, sf0001, out).collect())
    assert len(counts) == 14
    for name, n in counts.items():
        assert storage.read_table(spark, out, name).count() == n
    stored = storage.read_table(spark, out, "supply_log_fact")
    assert Counter(spark_rows(stored)) == Counter(spark_rows(jobs.supply_log_fact(spark, sf0001)))
    dedup = storage.table_path(spark, out, "dedup_encounters")
    assert os.path.isdir(os.path.join(dedup.replace("file:", ""), "_folder=Log book record"))


def _folder_with_broken_bill(spark, sf0001):
    """A copy of the small tables where one bill document is made-up broken JSON."""
    from wardflow.sources.tables import read_raw
    folder = tempfile.mkdtemp(prefix="broken-")
    for t in ["encounters", "subjects", "roster", "demands", "payments", "water_connections",
              "tenant_expenses"]:
        read_raw(spark, sf0001, t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    bills = read_raw(spark, sf0001, "bills")
    broken = b.documents_df(spark, ['{"id": "x", "billDetails": [']).select(*bills.columns)
    bills.unionByName(broken).write.parquet(os.path.join(folder, "bills.parquet"))
    return folder


def test_malformed_json_stops_billing_build(spark, sf0001):
    import pytest
    folder = _folder_with_broken_bill(spark, sf0001)
    out = tempfile.mkdtemp(prefix="build-")
    with pytest.raises(ValueError, match="malformed"):
        builds.billing_ledger_build(spark, folder, out)
    assert not os.listdir(out)
    counts = dict(builds.billing_ledger_build(spark, folder, out, quarantine=True).collect())
    assert len(counts) == 8
    q = storage.read_table(spark, out, "billing_document_quarantine").collect()
    assert [(r.table_name, r.load_id, r.reason) for r in q] == [("bills", "load-0", "not_json")]


def test_roster_export_and_views(spark, sf0001):
    from wardflow.operators import marts
    from wardflow.sources.roster import read_roster_export
    folder = tempfile.mkdtemp(prefix="roster-")
    path = os.path.join(folder, "roster.csv")
    with open(path, "w", encoding="utf-8") as f:  # a made-up two-user export
        f.write('AVNI Username,Username,Mobile Numbers,"Catchement( Dist, Block, GP, Ward)"\n')
        f.write('FW1@demo,Someone,"0123, 0456","North, B1, Old Town, W07"\n')
        f.write('fw2@demo ,Other,,\n')
    roster = read_roster_export(spark, path)
    assert roster.columns == ["survey_username", "display_name", "mobile_numbers", "catchment"]
    tenants = spark.createDataFrame([("fw1@demo", "t1", "wah")],
                                    "username string, tenantid string, ward_code string")
    got = {r.survey_username: (r.ward_name, r.data_received)
           for r in marts.roster_coverage(roster, tenants).collect()}
    assert got == {"fw1@demo": ("w07", "YES"), "fw2@demo ": (None, "NO")}
    out = tempfile.mkdtemp(prefix="views-")
    builds.survey_star_build(spark, sf0001, out)
    storage.register_views(spark, out, ["supply_log_fact"])
    assert spark.sql("SELECT COUNT(*) FROM supply_log_fact").first()[0] == \
        storage.read_table(spark, out, "supply_log_fact").count()


def _duck_with(spark, frames: dict, empty_from: str):
    """DuckDB views over made-up frames; every other raw table is empty."""
    import duckdb
    from tests.compare import RAW_TABLES
    folder = tempfile.mkdtemp(prefix="duck-")
    con = duckdb.connect()
    for t in RAW_TABLES:
        if t in frames:
            path = os.path.join(folder, f"{t}.parquet")
            frames[t].coalesce(1).write.parquet(path)
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        else:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{empty_from}/{t}.parquet') WHERE false")
    return con


@pytest.mark.parametrize("name, most", [("service_scorecard", 2), ("scorecard_tier_distribution", 2),
                                        ("quality_report", 0), ("monthly_ledger", 1)])
def test_submissions_are_read_few_times(spark, sf001, name, most):
    """Once for the activity and once for the users' tenants; the report reads what it stored."""
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[ID#.*Encounter_type#", plan)) <= most

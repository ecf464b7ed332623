"""Stored versions, quarantine in builds, the quality gate and streams over folders."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import spark_rows
from wardflow.operators import flatten, ledger_analytics, survey_analytics
from wardflow.plans import builds, jobs, storage
from wardflow.sources.tables import read_raw

TABLES = ["encounters", "subjects", "roster", "bills", "demands", "payments", "water_connections", "tenant_expenses"]


def test_reads_the_version_written_last(spark):
    out = tempfile.mkdtemp(prefix="versions-")
    for version, n in (("run-9", 9), ("run-10", 10)):
        storage.write_table(spark.range(n), out, "t", version)
    assert storage.read_table(spark, out, "t").count() == 10
    assert storage.read_table(spark, out, "t", "run-9").count() == 9


def test_partitioned_table_keeps_empty_text(spark):
    out = tempfile.mkdtemp(prefix="versions-")
    rows = [("", 1), (None, 2), ("a", 3)]
    storage.write_table(spark.createDataFrame(rows, "form string, n int"), out, "t", "v", partition_by="form")
    assert {tuple(r) for r in storage.read_table(spark, out, "t").collect()} == set(rows)


def test_one_folder_of_a_partitioned_table(spark):
    out = tempfile.mkdtemp(prefix="versions-")
    rows = spark.createDataFrame([("", 1), (None, 2), ("a b", 3), ("c/d", 4)], "form string, n int")
    storage.write_table(rows, out, "t", "v", partition_by="form")
    stored = storage.read_table(spark, out, "t", keep_folder=True)
    for form, n in (("a b", 3), ("c/d", 4)):
        part = storage.in_folder(stored, form)
        assert [(r.form, r.n) for r in part.collect()] == [(form, n)]
        assert part.select(F.input_file_name()).distinct().count() == 1
        assert "PartitionFilters: [isnotnull(_folder" in part._jdf.queryExecution().executedPlan().toString()
    assert storage.in_folder(rows, "a b").count() == 4


def test_upsert_keeps_stored_locations(spark, sf0001):
    out = tempfile.mkdtemp(prefix="upsert-")
    first = builds.location_upsert_build(spark, sf0001, out, "run-8")
    only_stored = first.limit(1).withColumn("location_id", F.lit("stored-only"))
    storage.write_table(first.unionByName(only_stored), out, "location_changes", "run-9")
    again = builds.location_upsert_build(spark, sf0001, out, "run-10")
    assert again.where(F.col("location_id") == "stored-only").count() == 1
    assert again.count() == first.count() + 1


def test_many_keys_flatten(spark):
    document = "{" + ", ".join(f'"k{i}": {i}' for i in range(2500)) + ', "a b": 1, "a-b": 2}'
    got = flatten.flatten_json(spark.createDataFrame([("x", document)], "id string, doc string"), "doc", "id").first()
    assert len(got) == 2503 and got["k2499"] == "2499"
    assert {got["a_b"], got["a_b_2"]} == {"1", "2"}


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders(spark, sf0001, parts):
    folder = tempfile.mkdtemp(prefix="tables-")
    for t in TABLES:
        read_raw(spark, sf0001, t).repartition(parts).write.parquet(os.path.join(folder, f"{t}.parquet"))
    assert Counter(spark_rows(jobs.encounters_stream_dedup(spark, folder))) == Counter(spark_rows(jobs.dedup_encounters(spark, sf0001)))


def test_builds_set_unreadable_rows_aside(spark, sf0001):
    """The amounts "12,5" and "abc" are made up."""
    folder, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="build-")
    for t in TABLES:
        rows = read_raw(spark, sf0001, t)
        if t == "payments":
            bad = b.documents_df(spark, ['{"id": "p1", "totalAmountPaid": "12,5", "paymentDetails": [{"id": "d1"}]}',
                                         '{"id": "p2", "totalAmountPaid": "abc", "paymentDetails": [{"id": "d2"}]}'])
            rows = rows.unionByName(bad.select(*rows.columns))
        rows.write.parquet(os.path.join(folder, f"{t}.parquet"))
    builds.billing_ledger_build(spark, folder, out)
    aside = storage.read_table(spark, out, "billing_document_quarantine")
    assert {r.reason for r in aside.collect()} == {"bad_amount"} and aside.count() == 2
    assert storage.read_table(spark, out, "payment_lines").where("paymentid in ('p1', 'p2')").count() == 0
    assert storage.read_table(spark, out, "survey_record_quarantine").count() == 0
    direct = jobs.payment_lines(spark, folder).where("paymentid in ('p1', 'p2')").collect()
    assert [r.totalpaymentpaid for r in direct] == [None, None]


def test_failed_gate_reaches_the_caller(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gate-")
    report = jobs.quality_gate(spark, sf0001)
    assert report.count() == 115
    if report.where("not passed").count():
        with pytest.raises(builds.QualityGateFailed) as failed:
            builds.nightly_rebuild(spark, sf0001, out)
        assert spark.read.parquet(failed.value.report_path).count() == 115
        assert failed.value.counts.count() == 24


def test_consumers_count_exactly_while_few(spark):
    rows = [("t1", f"c{i % 90}") for i in range(300)] + [("t2", f"c{i}") for i in range(20000)] + [("t3", None)]
    got = dict(ledger_analytics.approx_consumers_per_tenant(
        spark.createDataFrame(rows, "tenantid string, consumercode string")).collect())
    assert got["t1"] == 90 and got["t3"] == 0 and abs(got["t2"] - 20000) < 1000


def test_district_without_wards_stays(spark):
    rows = [("d1", "2024-01-05", "b", "g", None, "Yes"), ("d2", "2024-01-05", "b", "g", "w", "Yes"), ("d2", "2024-01-09", "b", "g", "v", "No")]
    log = spark.createDataFrame(rows, "district_name string, day string, block_name string, gp_name string, ward_name string, "
                                      "met_27_days_goal string").withColumn("meeting_date", F.to_date("day"))
    got = {r.district_name: (r.wards_reporting, r.wards_meeting_goal, r.goal_rate)
           for r in survey_analytics.district_supply_goal_rate(log).collect()}
    assert got == {"d1": (0, 0, None), "d2": (2, 1, 0.5)}

"""Streaming jobs: results equal the batch jobs, batches may split and restart anywhere."""

from __future__ import annotations

import os
import tempfile

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.compare import spark_rows
from wardflow.operators import billing
from wardflow.plans import jobs
from wardflow.sources.tables import read_raw
from wardflow.streaming import changelog
from wardflow.streaming import jobs as stream


def _split(spark, df, column, parts, folder):
    """Write a table as several files (made-up arrival batches) ordered by ``column``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(column).asc_nulls_first())))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}")))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def _feed(files, landing, upto):
    """Copy the first ``upto`` arrival files into the landing folder the stream reads."""
    for i, src in enumerate(files[:upto]):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"batch{i}-{name}")
                if not os.path.exists(dst):
                    with open(os.path.join(src, name), "rb") as a, open(dst, "wb") as b:
                        b.write(a.read())


def test_dedup_stream_with_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    enc = read_raw(spark, sf001, "encounters")
    # arrival order by modification time reversed, so later versions arrive first
    files = _split(spark, enc, "last_modified_at", 3, os.path.join(work, "parts"))[::-1]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _feed(files, landing, 2)
    stream.encounters_stream_dedup(spark, landing, out, ckpt, max_files=1)
    _feed(files, landing, 3)  # restart with the same checkpoint after more rows land
    stream.encounters_stream_dedup(spark, landing, out, ckpt, max_files=1)
    got = stream.read_dedup(spark, out)
    want = jobs.dedup_encounters(spark, sf001)
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_supply_log_stream_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    enc = read_raw(spark, sf001, "encounters")
    files = _split(spark, enc, "ID", 2, os.path.join(work, "parts"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    subjects = read_raw(spark, sf001, "subjects")
    _feed(files, landing, 1)
    stream.supply_log_stream(spark, landing, subjects, out, ckpt, max_files=1)
    _feed(files, landing, 2)
    stream.supply_log_stream(spark, landing, subjects, out, ckpt, max_files=1)
    got = stream.read_supply_log(spark, out)
    assert Counter(spark_rows(got)) == Counter(spark_rows(jobs.supply_log_fact(spark, sf001)))


def test_paid_ledger_stream_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    pay = read_raw(spark, sf001, "payments")
    files = _split(spark, pay, "loaded_at", 3, os.path.join(work, "parts"))
    _feed(files, landing, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream.payments_stream_ledger(spark, landing, out, ckpt, max_files=1)
    got = stream.read_paid_ledger(spark, out)
    from wardflow.operators.marts import paid_by_month
    want = paid_by_month(jobs.payment_lines(spark, sf001)).select(
        "consumercode", "tenantid", "reporting_month", "reporting_year", "meeting_date",
        F.col("amount_paid").cast("decimal(34,4)"))
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_retried_batch_replaces_its_rows(spark):
    """Made-up changes: key a changes twice, key b loses its rows, batch 1 is written again after a stop."""
    root = os.path.join(tempfile.mkdtemp(prefix="stream-"), "log")
    schema = "_k string, v int, _kept boolean"
    changelog.write_batch(spark.createDataFrame([("a", 1, True), ("b", 1, True), ("c", 1, True), ("c", 2, True)], schema), root, 0)
    for _ in range(2):
        changelog.write_batch(spark.createDataFrame([("a", 2, True), ("b", None, None)], schema), root, 1)
    got = changelog.current_rows(spark, root, ["_k", "v"]).collect()
    assert sorted(tuple(r) for r in got) == [("a", 2), ("c", 1), ("c", 2)]


def test_charges_meet_payments_from_two_streams(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    tables = {t: read_raw(spark, sf0001, t) for t in ("demands", "payments")}
    files = {t: _split(spark, rows, "loaded_at", 2, os.path.join(work, f"{t}-parts")) for t, rows in tables.items()}
    for t in tables:
        os.makedirs(os.path.join(work, t))
    # Payments of the first half come before any charge, then the stream stops twice.
    for seen in ({"payments": 1, "demands": 0}, {"payments": 1, "demands": 1}, {"payments": 2, "demands": 2}):
        for t, upto in seen.items():
            _feed(files[t], os.path.join(work, t), upto)
        stream.charge_payment_stream(spark, os.path.join(work, "demands"), os.path.join(work, "payments"), os.path.join(work, "out"),
                                     os.path.join(work, "state"))
    got = stream.read_charge_payments(spark, os.path.join(work, "out"))
    charges = billing.demand_lines(tables["demands"], with_load=True).alias("c")
    paid = billing.payment_lines(tables["payments"], with_load=True).alias("p")
    apart = F.abs(F.unix_micros("c.loaded_at") - F.unix_micros("p.loaded_at")) <= 90 * 86_400_000_000
    pairs = charges.join(paid, F.expr("c.consumercode = p.consumercode and months_between(trunc(paymentdate, 'month'), trunc(demandtodate, 'month')) = 1") & apart)
    want = {}
    for r in pairs.select("demandid", "paymentid", "paymentdetailid", F.greatest("c.loaded_at", "p.loaded_at"), "c.consumercode", "demandtodate", "paymentdate").collect():
        want[r[:3]] = min(want.get(r[:3], r[3:]), r[3:])
    assert want and {(r.demandid, r.paymentid, r.paymentdetailid): (r.matched_at, r.consumercode, r.demandtodate, r.paymentdate)
                     for r in got.collect()} == want

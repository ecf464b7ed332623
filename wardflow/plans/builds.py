"""Builds that write warehouse tables and report what they wrote.

Every build reads its raw inputs once with explicit schemas, writes each
table as a new committed version (see ``storage``), and reads the stored
deduplicated submissions and staging tables back for the tables that
depend on them, so shared work is done once and lineage stays short.  A
rerun with the same run id adds a new attempt of the same versions with the same rows.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import marts, quality
from wardflow.operators.quarantine import with_document_reason, with_survey_reason
from wardflow.plans import storage
from wardflow.plans.warehouse import RunParams, Warehouse
from wardflow.sources.schemas import BILLING_TABLES

REASON = "_reason"
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])

SURVEY_TABLES = ["normalize_encounters", "normalize_subjects", "dedup_encounters",
                 "location_changes", "activity_dimension", "subject_bridge",
                 "location_dimension", "user_locations", "supply_log_fact",
                 "community_meeting_fact", "committee_meeting_fact", "tank_cleaning_fact",
                 "water_quality_fact", "task_matrix"]

BILLING_STAGING = ["bill_lines", "demand_lines", "payment_lines", "expense_records",
                   "connection_holders"]

ALL_TABLES = SURVEY_TABLES + BILLING_STAGING + ["user_tenants", "monthly_ledger",
                                                 "income_vs_expense", "roster_coverage",
                                                 "service_scorecard"]

# Survey tables in dependency levels: each level reads only stored tables of
# earlier levels (or raw inputs).
SURVEY_LEVELS = [
    ["normalize_encounters", "normalize_subjects", "subject_bridge", "activity_dimension",
     "location_changes"],
    ["dedup_encounters", "location_dimension"],
    ["user_locations", "supply_log_fact", "community_meeting_fact", "committee_meeting_fact",
     "tank_cleaning_fact", "water_quality_fact", "task_matrix"],
]

# Stored tables whose files hold one form each, so that a form's fact reads
# its own folder alone.
PARTITIONED = {"dedup_encounters": "encounter_type"}

# Tables that later steps read back from storage instead of recomputing.
REUSED = {"normalize_encounters", "normalize_subjects", "dedup_encounters", "subject_bridge", "activity_dimension",
          "supply_log_fact", "bill_lines", "demand_lines", "payment_lines", "expense_records",
          "connection_holders", "user_tenants", "monthly_ledger", "water_quality_fact",
          "committee_meeting_fact", "community_meeting_fact", "tank_cleaning_fact",
          "service_scorecard"}


class QualityGateFailed(RuntimeError):
    """Raised when a rebuild's declared rules do not all pass."""

    def __init__(self, report_path: str, failed: int):
        super().__init__(f"{failed} quality rule(s) failed; report at {report_path}")
        self.report_path = report_path
        self.failed = failed
        self.counts: DataFrame | None = None  # rows written per table, after a whole rebuild


@dataclass
class BuildContext:
    spark: SparkSession
    warehouse: Warehouse
    out_dir: str
    version: str
    counts: list
    parallel_writes: int = 8
    _lock: threading.Lock = field(default_factory=threading.Lock)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table, record its row count, and hand back the stored copy."""
        path = storage.write_table(df, self.out_dir, name, self.version, PARTITIONED.get(name))
        # The folder column of a partitioned table stays last, for readers of one form.
        stored = self.spark.read.parquet(path)
        n = stored.count()
        with self._lock:
            self.counts.append((name, n))
            if name in REUSED:
                self.warehouse.provide(name, stored)
        return stored

    def write_level(self, names: list[str]) -> None:
        """Write tables that do not depend on each other as concurrent Spark jobs.

        Plans are built on the calling thread; only the writes run in
        parallel, so the scheduler can overlap small jobs on idle cores.
        """
        plans = [(n, getattr(self.warehouse, n)()) for n in names]
        with ThreadPoolExecutor(max_workers=max(1, self.parallel_writes)) as pool:
            for f in [pool.submit(self.write, n, df) for n, df in plans]:
                f.result()

    def result(self) -> DataFrame:
        order = {n: i for i, n in enumerate(ALL_TABLES)}
        rows = sorted(self.counts, key=lambda r: order.get(r[0], len(order)))
        return self.spark.createDataFrame(rows, COUNT_SCHEMA)


def _context(spark, data_dir, out_dir, params):
    params = params or RunParams()
    return BuildContext(spark, Warehouse(spark, data_dir, params), out_dir, params.run_id, [])


def _set_aside(ctx: BuildContext, tables: list[str], with_reason, quarantine: str, kept: list[str],
               refuse_malformed: bool = False) -> None:
    """Store raw rows with the reason why they can't be read; staging reads those without one.

    Each document is checked once, whatever reads it later.  The checked rows
    go to the session's shared scratch folder, not among the tables.  With
    ``refuse_malformed`` the build stops at malformed JSON before it writes any
    table of the warehouse.
    """
    wh = ctx.warehouse
    plans = {t: with_reason(wh.raw(t), t, REASON) for t in tables}
    scratch = storage.new_run_dir(ctx.spark, "checked")
    with ThreadPoolExecutor(max_workers=max(1, ctx.parallel_writes)) as pool:
        paths = dict(zip(plans, pool.map(lambda t: storage.write_table(plans[t], scratch, t, ctx.version), plans)))
    checked = {t: ctx.spark.read.parquet(path) for t, path in paths.items()}
    aside = None
    for t, rows in checked.items():
        part = rows.where(F.col(REASON).isNotNull()).select(
            F.lit(t).alias("table_name"), *kept, F.col(REASON).alias("reason"))
        aside = part if aside is None else aside.unionByName(part)
        wh.provide("raw:" + t, rows.where(F.col(REASON).isNull()).drop(REASON))
    if refuse_malformed and not aside.where("reason = 'not_json'").isEmpty():
        raise ValueError("malformed billing JSON found; no table was replaced")
    storage.write_table(aside, ctx.out_dir, quarantine, ctx.version)


def _quarantine_surveys(ctx: BuildContext) -> None:
    """Write unreadable survey rows aside with their reason; staging reads the rest."""
    _set_aside(ctx, ["encounters", "subjects"], with_survey_reason, "survey_record_quarantine", [F.col("ID").alias("id")])


def _survey_steps(ctx: BuildContext) -> None:
    for level in SURVEY_LEVELS:
        ctx.write_level(level)


def _billing_steps(ctx: BuildContext) -> None:
    ctx.write_level(BILLING_STAGING + ["user_tenants"])
    ctx.write_level(["monthly_ledger"])
    ctx.write_level(["income_vs_expense"])


def survey_star_build(spark: SparkSession, data_dir: str, out_dir: str,
                      params: RunParams | None = None) -> DataFrame:
    """Typed survey tables, dimensions, bridge, the five form facts and the task grid."""
    ctx = _context(spark, data_dir, out_dir, params)
    _quarantine_surveys(ctx)
    _survey_steps(ctx)
    return ctx.result()


def _quarantine_billing(ctx: BuildContext, refuse_malformed: bool) -> None:
    """Write unreadable billing rows aside with their reason; staging reads the rest."""
    _set_aside(ctx, list(BILLING_TABLES), with_document_reason, "billing_document_quarantine",
               ["load_id", "loaded_at"], refuse_malformed)


def billing_ledger_build(spark: SparkSession, data_dir: str, out_dir: str,
                         params: RunParams | None = None, quarantine: bool = False) -> DataFrame:
    """Five billing staging tables, user tenants, the monthly ledger and income against expense.

    Rows with unreadable amounts, times or child rows are written aside with
    their reason, and the tables are built from the rest.  Malformed JSON stops
    the build before any table is written, unless ``quarantine`` sets it aside too.
    """
    ctx = _context(spark, data_dir, out_dir, params)
    _quarantine_billing(ctx, refuse_malformed=not quarantine)
    _quarantine_surveys(ctx)
    _billing_steps(ctx)
    return ctx.result()


def quality_gate(spark: SparkSession, out_dir: str, version: str,
                 fail_on_error: bool = True) -> DataFrame:
    """Run the declared rules over the stored tables of one run and write the report.

    Returns the stored report.  A failing rule raises ``QualityGateFailed``, which
    names the stored report, unless ``fail_on_error`` is off.
    """
    rules = quality.declared_rules()
    tables = {t: storage.read_table(spark, out_dir, t, version) for t in {r.table for r in rules}}
    report = quality.quality_report(spark, tables, rules)
    path = storage.write_table(report, out_dir, "quality_report", version)
    stored = spark.read.parquet(path)
    failed = stored.where(~F.col("passed")).count()
    if failed and fail_on_error:
        raise QualityGateFailed(path, failed)
    return stored


def nightly_rebuild(spark: SparkSession, data_dir: str, out_dir: str,
                    params: RunParams | None = None, fail_on_quality: bool = True,
                    quarantine: bool = False) -> DataFrame:
    """Rebuild all 24 warehouse tables in dependency order, then run the quality gate.

    Independent tables of one level are written concurrently.
    """
    ctx = _context(spark, data_dir, out_dir, params)
    _quarantine_billing(ctx, refuse_malformed=not quarantine)
    _quarantine_surveys(ctx)
    levels = [SURVEY_LEVELS[0] + BILLING_STAGING, SURVEY_LEVELS[1], SURVEY_LEVELS[2],
              ["user_tenants"], ["monthly_ledger", "roster_coverage"],
              ["income_vs_expense", "service_scorecard"]]
    for level in levels:
        if "service_scorecard" in level:
            wh = ctx.warehouse  # the stored facts are narrower than the submissions
            wh.provide("form_activity", marts.fact_activity(
                wh.supply_log_fact(), wh.water_quality_fact(), wh.committee_meeting_fact(),
                wh.community_meeting_fact(), wh.tank_cleaning_fact()))
        ctx.write_level(level)
    try:
        quality_gate(spark, out_dir, ctx.version, fail_on_error=fail_on_quality)
    except QualityGateFailed as failed:
        failed.counts = ctx.result()
        raise
    return ctx.result()


def location_upsert_build(spark: SparkSession, data_dir: str, out_dir: str, version: str) -> DataFrame:
    """Merge this run's location increment into the stored location table.

    Reads the table as it was committed last (an empty one when there is
    none) and writes the merged table as ``version``; rerunning with no new
    subject rows rewrites the same rows, and a restart never duplicates or loses
    a location because the merge is keyed by location id.
    """
    from wardflow.operators import dimensions
    wh = Warehouse(spark, data_dir)
    if storage.committed_versions(spark, out_dir, "location_changes"):
        stored = storage.read_table(spark, out_dir, "location_changes")
    else:
        stored = dimensions.location_changes(wh.raw("subjects")).limit(0)
    merged = dimensions.location_changes_upsert(wh.raw("subjects"), stored)
    path = storage.write_table(merged, out_dir, "location_changes", version)
    return spark.read.parquet(path)


def location_backfill_append(spark: SparkSession, data_dir: str, target: str,
                             params: RunParams | None = None) -> int:
    """Append this run's locations to a stored location dimension (Parquet folder).

    Existing files are left untouched and nothing is de-duplicated, so
    running it twice appends twice.  Returns the number of rows appended.
    """
    from wardflow.operators import dimensions
    params = params or RunParams()
    wh = Warehouse(spark, data_dir, params)
    new_rows = dimensions.location_dimension(wh.location_changes(), params.run_id,
                                             params.run_ts).drop("block_level")
    new_rows.write.mode("append").parquet(target)
    return new_rows.count()

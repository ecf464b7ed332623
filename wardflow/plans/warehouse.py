"""The warehouse over one folder of raw tables: every table as a lazily built DataFrame.

``Warehouse`` reads each raw input once (explicit schema) and builds each
derived table at most once per instance, so a job that needs several tables
shares their plans.  Nothing runs until an action.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions import observations as ob
from wardflow.operators import billing, dimensions, facts, marts, surveys
from wardflow.plans.storage import in_folder, shared_dir
from wardflow.sources.tables import read_raw


@dataclass(frozen=True)
class RunParams:
    """Run identity and reference date; no operator reads the clock."""
    run_id: str = "wardflow-run"
    run_ts: _dt.datetime = _dt.datetime(2025, 1, 1, 0, 0, 0)
    as_of: _dt.date = _dt.date(2025, 1, 1)


def use_utc(spark: SparkSession) -> None:
    """Text timestamps are UTC; read and show instants in UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, params: RunParams | None = None,
                 tables: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or RunParams()
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._memo("raw:" + name, lambda: read_raw(self.spark, self.data_dir, name))

    def materialize(self, names: list[str]) -> None:
        """Compute tables once and keep them as reliable checkpoints for later readers.

        Names must be given in dependency order; each later table is built
        from the checkpointed copies of the earlier ones, so shared inputs
        are computed once and lineage stays short.  Checkpoints go to the
        session's ``spark.checkpoint.dir``.
        """
        if self.spark.sparkContext.getCheckpointDir() is None:
            self.spark.sparkContext.setCheckpointDir(shared_dir(self.spark) + "/checkpoints")
        for name in names:
            self._cache[name] = getattr(self, name)().checkpoint(eager=True)

    def provide(self, name: str, df: DataFrame) -> None:
        """Use an already built (for example, stored) table in place of building it."""
        self._cache[name] = df

    # survey staging and dimensions
    def normalize_encounters(self):
        return self._memo("normalize_encounters",
                          lambda: surveys.normalize_encounters(self.raw("encounters")))

    def normalize_subjects(self):
        return self._memo("normalize_subjects",
                          lambda: surveys.normalize_subjects(self.raw("subjects")))

    def dedup_encounters(self):
        return self._memo("dedup_encounters",
                          lambda: surveys.dedup_encounters(self.normalize_encounters()))

    def location_changes(self):
        return self._memo("location_changes",
                          lambda: dimensions.location_changes(self.raw("subjects")))

    def activity_dimension(self):
        p = self.params
        return self._memo("activity_dimension", lambda: dimensions.activity_dimension(
            self.raw("encounters"), p.run_id, p.run_ts))

    def subject_bridge(self):
        return self._memo("subject_bridge", lambda: dimensions.subject_bridge(self.raw("subjects")))

    def location_dimension(self):
        p = self.params
        return self._memo("location_dimension", lambda: dimensions.location_dimension(
            self.location_changes(), p.run_id, p.run_ts))

    def user_locations(self):
        return self._memo("user_locations", lambda: dimensions.user_locations(
            self.dedup_encounters(), self.normalize_subjects(), self.subject_bridge(),
            self.activity_dimension()))

    def form_base(self):
        return self._memo("form_base", lambda: dimensions.form_base(
            self.dedup_encounters(), self.normalize_subjects(), self.subject_bridge()))

    # form facts
    def supply_log_fact(self):
        return self._memo("supply_log_fact", lambda: facts.supply_log_fact(in_folder(self.form_base(), ob.LOG_BOOK)))

    def community_meeting_fact(self):
        return self._memo("community_meeting_fact", lambda: facts.community_meeting_fact(
            in_folder(self.form_base(), ob.COMMUNITY_MEETING), self.params.run_id))

    def committee_meeting_fact(self):
        return self._memo("committee_meeting_fact", lambda: facts.committee_meeting_fact(
            in_folder(self.form_base(), ob.COMMITTEE_MEETING), self.params.run_id))

    def tank_cleaning_fact(self):
        return self._memo("tank_cleaning_fact", lambda: facts.tank_cleaning_fact(
            in_folder(self.form_base(), ob.TANK_CLEANING), self.params.run_id))

    def water_quality_fact(self):
        return self._memo("water_quality_fact", lambda: facts.water_quality_fact(
            in_folder(self.form_base(), ob.WATER_QUALITY), self.params.run_id))

    def water_quality_readings(self):
        return self._memo("water_quality_readings",
                          lambda: facts.water_quality_readings(in_folder(self.form_base(), ob.WATER_QUALITY)))

    def task_matrix(self):
        return self._memo("task_matrix", lambda: marts.task_matrix(self.dedup_encounters()))

    # billing staging
    def bill_lines(self):
        return self._memo("bill_lines", lambda: billing.bill_lines(self.raw("bills")))

    def demand_lines(self):
        return self._memo("demand_lines", lambda: billing.demand_lines(self.raw("demands")))

    def payment_lines(self):
        return self._memo("payment_lines", lambda: billing.payment_lines(self.raw("payments")))

    def expense_records(self):
        return self._memo("expense_records",
                          lambda: billing.expense_records(self.raw("tenant_expenses")))

    def connection_holders(self):
        return self._memo("connection_holders",
                          lambda: billing.connection_holders(self.raw("water_connections")))

    def demand_latest_version(self):
        return self._memo("demand_latest_version",
                          lambda: billing.demand_latest_version(self.raw("demands")))

    # marts
    def user_tenants(self):
        return self._memo("user_tenants", lambda: marts.user_tenants(self.supply_log_fact()))

    def monthly_ledger(self):
        return self._memo("monthly_ledger", lambda: marts.monthly_ledger(
            self.payment_lines(), self.demand_lines(), self.connection_holders(),
            self.user_tenants()))

    def income_vs_expense(self):
        return self._memo("income_vs_expense", lambda: marts.income_vs_expense(
            self.monthly_ledger(), self.expense_records()))

    def roster_coverage(self):
        return self._memo("roster_coverage", lambda: marts.roster_coverage(
            self.raw("roster"), self.user_tenants()))

    def form_activity(self):
        return self._memo("form_activity", lambda: facts.form_activity(self.form_base()))

    def service_scorecard(self, as_of: _dt.date | None = None):
        as_of = as_of or self.params.as_of
        return self._memo(f"service_scorecard:{as_of}", lambda: marts.service_scorecard(
            self.form_activity(), self.monthly_ledger(), as_of))

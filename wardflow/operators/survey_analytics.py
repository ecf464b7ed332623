"""Analyses over the survey submissions and the form facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.functions.distances import degrees, distance_km
from wardflow.functions import observations as ob
from wardflow.functions.columns import month_start, utc_timestamp
from wardflow.operators.dimensions import GEO
from wardflow.operators.ledger_analytics import null_safe_join
from wardflow.operators.marts import SCORE_COLUMNS, SCORE_NAMES
from wardflow.sources.schemas import AUDIT_DDL

FORM_COUNTS = [("log_books", ob.LOG_BOOK), ("committee_meetings", ob.COMMITTEE_MEETING),
               ("community_meetings", ob.COMMUNITY_MEETING), ("water_tests", ob.WATER_QUALITY),
               ("tank_cleanings", ob.TANK_CLEANING)]


def user_monthly_activity(dedup: DataFrame) -> DataFrame:
    """Per user and month: active days and submissions by form."""
    dated = dedup.where(F.col("meeting_date").isNotNull())
    known = F.col("encounter_type").isin(*[f for _, f in FORM_COUNTS])
    return (dated.groupBy("username", month_start(F.col("meeting_date")).alias("month_start"))
            .agg(F.count_distinct("meeting_date").alias("active_days"),
                 *[F.count_if(F.col("encounter_type") == f).alias(n) for n, f in FORM_COUNTS],
                 F.count_if(~F.coalesce(known, F.lit(False))).alias("other_forms")))


def ward_supply_monthly(supply_log: DataFrame) -> DataFrame:
    """Per ward and reporting month: log books, users, mean days with water, goal share."""
    return (supply_log.groupBy(*GEO, "reporting_year", "reporting_month")
            .agg(F.count(F.lit(1)).alias("log_books"),
                 F.count_distinct("username").alias("users"),
                 F.avg("days_with_water").alias("mean_days_with_water"),
                 (F.count_if(F.col("met_27_days_goal") == "Yes") / F.count(F.lit(1)))
                 .cast("double").alias("goal_met_share")))


def district_supply_goal_rate(supply_log: DataFrame) -> DataFrame:
    """Per district and month: wards reporting and wards whose every log book met the goal.

    Log books without a ward count for no ward, but keep their district and month.
    """
    rows = supply_log.where(F.col("meeting_date").isNotNull())
    wards = (rows.groupBy("district_name", month_start(F.col("meeting_date")).alias("month_start"),
                          "block_name", "gp_name", "ward_name")
             .agg(F.min(F.col("met_27_days_goal") == "Yes").alias("_all_met")))
    return (wards.groupBy("district_name", "month_start")
            .agg(F.count("ward_name").alias("wards_reporting"),
                 F.count_if(F.col("_all_met") & F.col("ward_name").isNotNull()).alias("wards_meeting_goal"))
            .withColumn("goal_rate",
                        F.try_divide("wards_meeting_goal", "wards_reporting").cast("double")))


def once_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest row, so repeated joined copies count once."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r"))
            .select(*keys, *[F.col("_r." + c).alias(c) for c in rest]))


# A reading exceeds its limit when it is below ``low`` or at/above ``high``.
EXCEEDANCE_LIMITS = {
    "PH": (6.5, None),
    "Total Hardness": (None, 600.0),
    "Total Alkalnity": (None, 600.0),
    "Chloride": (None, 1000.0),
    "Nitrate": (None, 45.0),
    "Arsenic": (None, 0.01),
    "Fluoride": (None, 1.5),
    "Iron": (None, 1.0),
    "Bacteriological Contamination": (None, 1.0),
}


def _exceeds(key: Column, reading: Column) -> Column:
    expr = F.lit(False)
    for k, (low, high) in EXCEEDANCE_LIMITS.items():
        cond = F.lit(False)
        if k == "PH":
            cond = (reading < 6.5) | (reading > 8.5)
        elif high is not None:
            cond = reading >= high
        expr = F.when(key == k, cond).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def water_quality_exceedances(readings: DataFrame) -> DataFrame:
    """Readings outside the permitted limit printed beside them (NULL readings never exceed)."""
    once = once_per(readings.select("encounter_id", "parameter_key", *GEO, "username",
                                    "meeting_date", "reading", "limit_label"),
                    ["encounter_id", "parameter_key"])
    return (once.where(F.col("reading").isNotNull()
                       & _exceeds(F.col("parameter_key"), F.col("reading")))
            .select("encounter_id", *GEO, "username", "meeting_date",
                    F.col("parameter_key").alias("parameter"), "reading", "limit_label"))


def water_quality_monthly_trend(readings: DataFrame) -> DataFrame:
    """Per district, month and parameter: tests and the mean, minimum and maximum reading."""
    once = once_per(readings.select("encounter_id", "parameter_key", "district_name",
                                    "meeting_date", "reading"),
                    ["encounter_id", "parameter_key"])
    valid = once.where(F.col("reading").isNotNull() & F.col("meeting_date").isNotNull())
    return (valid.groupBy("district_name", month_start(F.col("meeting_date")).alias("month_start"),
                          F.col("parameter_key").alias("parameter"))
            .agg(F.count(F.lit(1)).alias("tests"), F.avg("reading").alias("mean_reading"),
                 F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading")))


def meeting_attendance_summary(committee: DataFrame, community: DataFrame) -> DataFrame:
    """Per ward and month: committee and community meetings held and their attendance."""
    c = once_per(committee.select("encounter_id", *GEO, "meeting_date", "num_members_attended",
                                  "num_women_participants"), ["encounter_id"])
    j = once_per(community.select("encounter_id", *GEO, "meeting_date", "num_participants",
                                  "num_women_participants"), ["encounter_id"])
    both = (c.select("encounter_id", *GEO, "meeting_date", F.lit("committee").alias("kind"),
                     F.col("num_members_attended").alias("attendance"), "num_women_participants")
            .unionByName(j.select("encounter_id", *GEO, "meeting_date",
                                  F.lit("community").alias("kind"),
                                  F.col("num_participants").alias("attendance"),
                                  "num_women_participants")))
    is_c = F.col("kind") == "committee"

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    return (both.where(F.col("meeting_date").isNotNull())
            .groupBy(*GEO, month_start(F.col("meeting_date")).alias("month_start"))
            .agg(F.count_if(is_c).alias("committee_meetings"),
                 F.count_if(~is_c).alias("community_meetings"),
                 total(F.when(is_c, F.col("attendance"))).alias("committee_members"),
                 total(F.when(~is_c, F.col("attendance"))).alias("community_participants"),
                 total(F.col("num_women_participants")).alias("women")))


def women_participation_rate(committee: DataFrame) -> DataFrame:
    """Per district and year: share of committee meeting attendees who were women."""
    c = once_per(committee.select("encounter_id", "district_name", "meeting_date",
                                  "num_members_attended", "num_women_participants"),
                 ["encounter_id"])
    valid = c.where(F.col("num_members_attended").isNotNull()
                    & F.col("num_women_participants").isNotNull()
                    & F.col("meeting_date").isNotNull())
    return (valid.groupBy("district_name", F.year("meeting_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.sum("num_members_attended").cast("long").alias("members"),
                 F.sum("num_women_participants").cast("long").alias("women"))
            .withColumn("women_share", F.try_divide(F.col("women").cast("double"),
                                                    F.nullif(F.col("members"), F.lit(0)).cast("double"))))


def reporting_gaps(supply_log: DataFrame, first_month: _dt.date, last_month: _dt.date) -> DataFrame:
    """Months in [first_month, last_month] in which a log-book filer filed none.

    Each user row generates its own month list (a generator, not a join), and
    the covered months are removed with an anti join.
    """
    first = F.lit(first_month.replace(day=1))
    last = F.lit(last_month.replace(day=1))
    users = supply_log.where(F.col("username").isNotNull()).select("username").distinct()
    months = users.select("username", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
                          .alias("month_start"))
    covered = (supply_log.where(F.col("username").isNotNull() & F.col("meeting_date").isNotNull())
               .select("username", month_start(F.col("meeting_date")).alias("month_start"))
               .distinct())
    return months.join(covered, ["username", "month_start"], "left_anti")


def late_submissions(dedup: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Submissions entered more than ``threshold_days`` after the date they report on."""
    created = utc_timestamp(F.from_json(F.col("audit"), AUDIT_DDL).getField("Created at"))
    rows = (dedup.where(F.col("meeting_date").isNotNull())
            .select("id", "username", "encounter_type", "meeting_date",
                    F.to_date(created).alias("created_date"))
            .where(F.col("created_date").isNotNull())
            .withColumn("lag_days", F.datediff("created_date", "meeting_date")))
    return rows.where(F.col("lag_days") > threshold_days)


def duplicate_submission_audit(normalized: DataFrame, dedup: DataFrame) -> DataFrame:
    """Per user and form: rows received, rows kept, rows removed and distinct ids."""
    raw = (normalized.groupBy("username", "encounter_type")
           .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("id").alias("distinct_ids")))
    kept = dedup.groupBy("username", "encounter_type").agg(F.count(F.lit(1)).alias("kept_rows"))
    j = null_safe_join(raw, kept, ["username", "encounter_type"], "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long")
    return j.select("username", "encounter_type", "raw_rows", kept_rows.alias("kept_rows"),
                    (F.col("raw_rows") - kept_rows).alias("removed_rows"), "distinct_ids")


def orphan_encounters(dedup: DataFrame, subjects: DataFrame) -> DataFrame:
    """Deduplicated submissions whose subject is not registered."""
    known = subjects.select(F.col("ID").alias("subject_id")).where(F.col("subject_id").isNotNull())
    return (dedup.join(known, "subject_id", "left_anti")
            .select("id", "subject_id", "username", "encounter_type", "meeting_date"))


def voided_activity_audit(dedup: DataFrame) -> DataFrame:
    """Per form: kept rows, voided rows and rows whose voided flag is unknown."""
    return (dedup.groupBy("encounter_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("voided")).alias("voided_rows"),
                 F.count_if(F.col("voided").isNull()).alias("unknown_voided_rows")))


def approx_supply_days_quantiles(supply_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th and 50th percentiles of days with water per district.

    ``percentile_approx`` keeps a bounded summary per group and returns
    values present in the data; with accuracy 10,000 the rank error is at
    most n / 10,000.
    """
    rows = supply_log.where(F.col("days_with_water").isNotNull())
    q = F.percentile_approx("days_with_water", [0.1, 0.5], accuracy)
    return (rows.groupBy("district_name")
            .agg(F.count(F.lit(1)).alias("log_books"), q.alias("_q"))
            .select("district_name", "log_books", F.col("_q")[0].cast("int").alias("p10"),
                    F.col("_q")[1].cast("int").alias("p50")))


def scorecard_tier_distribution(scorecard: DataFrame) -> DataFrame:
    """How many users fall in each tier of each of the five service scores."""
    names = [SCORE_COLUMNS[n] for n in SCORE_NAMES]
    long = scorecard.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("score"), F.col(f"`{n}`").cast("double").alias("tier"))
        for n in names])))
    return long.groupBy("score", "tier").agg(F.count(F.lit(1)).alias("users"))


def district_scorecard_rollup(scorecard: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per district: scored users, their mean total score and users with full marks."""
    total = F.col("`" + SCORE_COLUMNS["total_score"] + "`")
    j = scorecard.join(tenants.select("username", "district_name"), "username", "left")
    return (j.groupBy("district_name")
            .agg(F.count(F.lit(1)).alias("users"), F.avg(total).alias("mean_total_score"),
                 F.count_if(total == 5).alias("full_marks_users")))


def roster_unreported_wards(coverage: DataFrame) -> DataFrame:
    """Per rostered district and block: logins rostered and logins that never reported."""
    reported = (coverage.groupBy("survey_username")
                .agg(F.max(F.col("data_received") == "YES").alias("_reported")))
    places = coverage.select("district_name", "block_name", "survey_username").distinct()
    j = places.join(reported, "survey_username", "inner")
    return (j.groupBy("district_name", "block_name")
            .agg(F.count(F.lit(1)).alias("rostered"),
                 F.count_if(~F.col("_reported")).alias("unreported"))
            .withColumn("unreported_share",
                        (F.col("unreported") / F.col("rostered")).cast("double")))


def user_travel_audit(dedup: DataFrame, max_kmh: float = 120.0) -> DataFrame:
    """Each user's moves between consecutive submissions; too fast ones are implausible.

    Points are compared within a user's month; the first of a month meets the
    last of the month before it that has any.  So a busy user's points are dealt
    over many tasks, and only one row a month is ordered over all of a user's time.
    """
    place = F.col("encounter_location")
    points = (dedup.select("username", F.col("encounter_date_time").alias("at"), "id",
                           degrees(place, "x", 180).alias("x"), degrees(place, "y", 90).alias("y"))
              .dropna(subset=["username", "at", "x", "y"]).distinct()
              .withColumn("month", F.trunc("at", "month")).withColumn("point", F.struct("at", "id", "x", "y")))
    in_month = Window.partitionBy("username", "month").orderBy("point")
    by_month = Window.partitionBy("username").orderBy("month")
    earlier = (points.groupBy("username", "month").agg(F.max("point").alias("last"))
               .select("username", "month", F.lag("last").over(by_month).alias("earlier")))
    moves = (points.withColumn("in_month", F.lag("point").over(in_month)).join(earlier, ["username", "month"])
             .withColumn("before", F.coalesce("in_month", "earlier")).where(F.col("before").isNotNull()))
    moved = (F.col("x") != F.col("before.x")) | (F.col("y") != F.col("before.y"))
    measured = moves.select(
        "username", F.col("before.id").alias("previous_id"), "id",
        F.col("before.at").alias("previous_date_time"), F.col("at").alias("encounter_date_time"),
        distance_km("before.x", "before.y", "x", "y").alias("distance_km"),
        ((F.unix_micros("at") - F.unix_micros("before.at")) / 3.6e9).alias("hours"), moved.alias("moved"))
    speed = F.try_divide("distance_km", "hours")
    return (measured.withColumn("speed_kmh", speed)
            .withColumn("implausible", F.when(F.col("hours") == 0, F.col("moved")).otherwise(F.col("speed_kmh") > max_kmh))
            .drop("moved"))

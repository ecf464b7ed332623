"""The five form facts, all built on one shared form base.

Each fact keeps one form type, drops empty observations, parses the
observation JSON once and reads its keys from that struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import (is_empty_object, month_abbreviation, surrogate_key,
                                        wall_clock)
from wardflow.functions import observations as ob
from wardflow.functions.observations import as_double, as_int, obs, parse_observations
from wardflow.operators.dimensions import GEO
from wardflow.sources.schemas import AUDIT_DDL

# Display names of the water-quality fact's parameter, reading and limit.
PARAMETER_COL = "पैरामीटर"
READING_COL = "अंतिम परीक्षण किया गया मान"
LIMIT_COL = "अनुमेय सीमा"


def form_rows(base: DataFrame, form: str) -> DataFrame:
    """Rows of one form with non-empty observations, observations and audit parsed."""
    return (base
            .where((F.col("encounter_type") == form)
                   & F.col("observations").isNotNull()
                   & ~is_empty_object(F.col("observations")))
            .withColumns({"_obs": parse_observations(F.col("observations")),
                          "_audit": F.from_json(F.col("audit"), AUDIT_DDL)}))


def _created_wall_clock():
    return wall_clock(F.col("_audit").getField("Created at"))


def days_in_month(month_text, year):
    """Days in 'Jan'..'Dec' (exact case) of a year; Feb has 28 days when the year is NULL."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    feb = F.when(leap, F.lit(29)).otherwise(F.lit(28))
    expr = F.when(month_text == "Feb", feb)
    for name in ("Jan", "Mar", "May", "Jul", "Aug", "Oct", "Dec"):
        expr = expr.when(month_text == name, F.lit(31))
    for name in ("Apr", "Jun", "Sep", "Nov"):
        expr = expr.when(month_text == name, F.lit(30))
    return expr


def days_with_water(total, days_no_water):
    return total - F.coalesce(days_no_water, F.lit(0))


SUPPLY_LOG_COLUMNS = ["meeting_date", "reporting_year", "reporting_month", "ward_name",
                      "created_at_timestamp", "block_name", "district_name", "gp_name",
                      "username", "days_no_water", "reasons_no_water", "total_days_in_month",
                      "days_with_water", "met_27_days_goal"]


def supply_log_fact(base: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per log book: days with and without water in the month and the 27-day goal.

    ``carry`` names extra base columns to keep after the fact's own columns.
    """
    rows = form_rows(base, ob.LOG_BOOK).select(
        "meeting_date", *GEO, "username", *carry,
        as_int(obs("_obs", ob.REPORTING_YEAR)).alias("reporting_year"),
        obs("_obs", ob.REPORTING_MONTH).alias("reporting_month"),
        _created_wall_clock().alias("created_at_timestamp"),
        as_int(obs("_obs", ob.DAYS_NO_WATER)).alias("days_no_water"),
        obs("_obs", ob.REASONS_NO_WATER).alias("reasons_no_water"),
    )
    total = days_in_month(F.col("reporting_month"), F.col("reporting_year"))
    with_water = days_with_water(F.col("total_days_in_month"), F.col("days_no_water"))
    return (rows.withColumn("total_days_in_month", total)
            .withColumn("days_with_water", with_water)
            .withColumn("met_27_days_goal",
                        F.when(F.col("days_with_water") >= 27, "Yes").otherwise("No"))
            .select(*SUPPLY_LOG_COLUMNS, *carry))


def form_activity(base: DataFrame) -> DataFrame:
    """Who filed which of the five forms when, with a log book's days, in one pass over the form base."""
    rows = (base.where(F.col("encounter_type").isin(*ob.FORMS) & F.col("observations").isNotNull()
                       & ~is_empty_object(F.col("observations")))
            .withColumn("_obs", F.when(F.col("encounter_type") == ob.LOG_BOOK, parse_observations(F.col("observations")))))
    no_water = as_int(obs("_obs", ob.DAYS_NO_WATER))
    total = days_in_month(obs("_obs", ob.REPORTING_MONTH), as_int(obs("_obs", ob.REPORTING_YEAR)))
    return rows.select("username", F.col("encounter_type").alias("form"), "meeting_date", F.col("id").alias("encounter_id"),
                       days_with_water(total, no_water).alias("days_with_water"), no_water.alias("days_no_water"))


def attendance_band(text):
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for band, value in ob.ATTENDANCE_BANDS.items():
        expr = expr.when(text == band, F.lit(value))
    return expr


def community_meeting_fact(base: DataFrame, run_id: str) -> DataFrame:
    """Per Jal Chaupal meeting: attendance, remarks and the two photo slots."""
    return form_rows(base, ob.COMMUNITY_MEETING).select(
        F.col("id").alias("encounter_id"), "meeting_date",
        F.month("meeting_date").alias("reporting_month"),
        F.year("meeting_date").alias("reporting_year"),
        month_abbreviation(F.col("meeting_date")).alias("meeting_month"),
        "username", *GEO,
        attendance_band(obs("_obs", ob.COMMUNITY_PARTICIPANTS)).alias("num_participants"),
        as_int(obs("_obs", ob.WOMEN_PARTICIPANTS)).alias("num_women_participants"),
        obs("_obs", ob.REMARKS).alias("remarks"),
        F.array(obs("_obs", ob.COMMUNITY_PHOTO_PROCEEDINGS),
                obs("_obs", ob.COMMUNITY_PHOTO_ATTENDANCE)).alias("photos_jal_chaupal"),
        _created_wall_clock().alias("created_at_timestamp"),
        F.lit(run_id).alias("create_audit_id"),
    )


def committee_meeting_fact(base: DataFrame, run_id: str) -> DataFrame:
    """Per WIMC meeting: member and women attendance, remarks and the photos present."""
    photos = F.filter(F.array(obs("_obs", ob.COMMITTEE_PHOTO_REGISTER),
                              obs("_obs", ob.COMMITTEE_PHOTO_ATTENDANCE)),
                      lambda x: x.isNotNull())
    return form_rows(base, ob.COMMITTEE_MEETING).select(
        F.col("id").alias("encounter_id"), "meeting_date",
        F.month("meeting_date").alias("reporting_month"),
        F.year("meeting_date").alias("reporting_year"), "username",
        as_int(obs("_obs", ob.COMMITTEE_MEMBERS)).alias("num_members_attended"),
        as_int(obs("_obs", ob.WOMEN_PARTICIPANTS)).alias("num_women_participants"),
        obs("_obs", ob.REMARKS).alias("remarks"),
        F.when(F.size(photos) > 0, photos).alias("photos"),
        *GEO,
        _created_wall_clock().alias("created_at_timestamp"),
        F.lit(run_id).alias("create_audit_id"),
    )


def tank_cleaning_fact(base: DataFrame, run_id: str) -> DataFrame:
    """Per tank cleaning: date, place, author, remarks; creation time kept as text."""
    return form_rows(base, ob.TANK_CLEANING).select(
        F.col("id").alias("encounter_id"), "meeting_date", *GEO, "username",
        obs("_obs", ob.REMARKS).alias("remarks"),
        F.col("_audit").getField("Created at").alias("created_at_timestamp"),
        F.lit(run_id).alias("create_audit_id"),
    )


def water_quality_readings(base: DataFrame) -> DataFrame:
    """Nine rows per water test: English key, printed label and limit, and the reading.

    The unpivot is one generator over a literal array of structs, so the
    parsed test is read once rather than once per parameter.
    """
    rows = form_rows(base, ob.WATER_QUALITY)
    entries = []
    for key, label, limit in ob.WATER_PARAMETERS:
        if key == ob.BACTERIA:
            reading = F.when(obs("_obs", key) == "Yes", F.lit(1.0)).otherwise(F.lit(0.0))
        else:
            reading = as_double(obs("_obs", key))
        entries.append(F.struct(F.lit(key).alias("parameter_key"), F.lit(label).alias("label"),
                                reading.alias("reading"), F.lit(limit).alias("limit_label")))
    return rows.select(
        F.col("id").alias("encounter_id"), *GEO, "encounter_type", "username", "meeting_date",
        _created_wall_clock().alias("created_at_timestamp"),
        F.inline(F.array(*entries)),
    )


def water_quality_fact(base: DataFrame, run_id: str) -> DataFrame:
    """Per water test and parameter: reading and its printed limit (display column names)."""
    return water_quality_readings(base).select(
        "encounter_id", *GEO, surrogate_key(F.col("encounter_type")).alias("activity_id"),
        "username", "meeting_date",
        F.col("label").alias(PARAMETER_COL), F.col("reading").alias(READING_COL),
        F.col("limit_label").alias(LIMIT_COL), "created_at_timestamp",
        F.lit(run_id).alias("create_audit_id"),
    )

"""Dimensions and bridges: locations, form types, subject-to-location, user locations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import change_type, surrogate_key, utc_timestamp
from wardflow.sources.schemas import AUDIT_DDL, LOCATION_DDL

GEO = ["ward_name", "block_name", "district_name", "gp_name"]


def run_timestamp(run_ts: _dt.datetime):
    """The run time as a TIMESTAMP read in the session zone (UTC), not the driver's local zone."""
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")

LOCATION_CHANGE_COLUMNS = ["location_id", *GEO, "src_created_timestamp",
                           "src_last_modified_at", "op_type"]


def location_parts(location_text):
    """The four location parts of a subject, as written; NULL when absent."""
    loc = F.from_json(location_text, LOCATION_DDL)
    return [loc.getField("Ward").alias("ward_name"), loc.getField("Block").alias("block_name"),
            loc.getField("District").alias("district_name"),
            loc.getField("Gram Panchayat").alias("gp_name")]


def subject_locations(subjects: DataFrame) -> DataFrame:
    """Raw subjects with their parsed location parts and audit times."""
    audit = F.from_json(F.col("audit"), AUDIT_DDL)
    return subjects.select(
        *location_parts(F.col("location")),
        utc_timestamp(audit.getField("Created at")).alias("_created"),
        utc_timestamp(F.col("last_modified_at")).alias("_modified"),
    )


def location_changes(subjects: DataFrame) -> DataFrame:
    """One row per distinct location with its first creation and last modification times."""
    grouped = (subject_locations(subjects)
               .groupBy(*GEO)
               .agg(F.min("_created").alias("src_created_timestamp"),
                    F.max("_modified").alias("src_last_modified_at")))
    return grouped.select(
        surrogate_key(*[F.col(c) for c in GEO]).alias("location_id"), *GEO,
        "src_created_timestamp", "src_last_modified_at",
        change_type(F.col("src_last_modified_at"), F.col("src_created_timestamp")).alias("op_type"),
    )


def activity_dimension(encounters: DataFrame, run_id: str, run_ts: _dt.datetime) -> DataFrame:
    """Distinct form types of all raw submissions (NULL included) with hashed keys."""
    types = encounters.select(F.col("Encounter_type").alias("activity_type")).distinct()
    return types.select(
        surrogate_key(F.col("activity_type")).alias("activity_id"), "activity_type",
        run_timestamp(run_ts).alias("create_db_timestamp"),
        F.lit(run_id).alias("create_audit_id"), F.lit(1).alias("is_active"),
    )


def subject_bridge(subjects: DataFrame) -> DataFrame:
    """One row per subject row: hashed id, subject id and the location parts."""
    return subjects.select(
        surrogate_key(F.col("ID")).alias("id"), F.col("ID").alias("subjects_id"),
        *location_parts(F.col("location")),
    )


def location_dimension(changes: DataFrame, run_id: str, run_ts: _dt.datetime) -> DataFrame:
    """Locations with a 'block ward' label and run audit columns."""
    ts = run_timestamp(run_ts)
    return changes.select(
        F.col("location_id").alias("location_sk"), F.col("district_name").alias("district"),
        F.col("block_name").alias("block"), F.col("gp_name").alias("gram_panchayat"),
        F.col("ward_name").alias("ward"),
        F.concat(F.coalesce(F.col("block_name"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("ward_name"), F.lit(""))).alias("block_level"),
        ts.alias("create_db_timestamp"), F.lit(run_id).alias("create_audit_id"),
        ts.alias("last_updated_timestamp"), F.lit(run_id).alias("update_audit_id"),
    )


def location_backfill(existing: DataFrame, changes: DataFrame, run_id: str,
                      run_ts: _dt.datetime) -> DataFrame:
    """Existing dimension rows plus this run's locations, appended without a duplicate check."""
    new_rows = location_dimension(changes, run_id, run_ts).drop("block_level")
    return existing.select(*new_rows.columns).unionByName(new_rows)


def subject_side(subjects_norm: DataFrame, bridge: DataFrame) -> DataFrame:
    """Typed subjects joined to the bridge: the subject half of every form join.

    Joining the two subject tables first (both keyed by subject id, both far
    smaller than the submissions) leaves a single join against the large
    encounter table.  A subject id present n times yields n*n rows, as the
    star join does.
    """
    return (subjects_norm.select(F.col("id").alias("_sid"), F.col("location"))
            .join(bridge.select(F.col("subjects_id").alias("_sid"), *GEO), "_sid", "inner"))


def form_base(dedup: DataFrame, subjects_norm: DataFrame, bridge: DataFrame) -> DataFrame:
    """Deduplicated submissions joined to their subject's location (unknown subjects drop)."""
    side = subject_side(subjects_norm, bridge)
    return dedup.join(side, dedup["subject_id"] == side["_sid"], "inner").drop("_sid")


def user_locations(dedup: DataFrame, subjects_norm: DataFrame, bridge: DataFrame,
                   activities: DataFrame) -> DataFrame:
    """One location per field user, taken from the subjects of their submissions.

    Only submissions whose form appears in the activity dimension count.  The
    choice among a user's locations is the smallest (GEO, location) tuple, so
    it does not depend on partitioning.
    """
    known = activities.select(F.col("activity_type").alias("encounter_type")).distinct()
    joined = form_base(dedup, subjects_norm, bridge).join(known, "encounter_type", "left_semi")
    pick = F.min(F.struct(*[F.col(c) for c in GEO], F.col("location"))).alias("_p")
    return (joined.groupBy("username").agg(pick)
            .select("username", F.col("_p.location").alias("location"),
                    *[F.col("_p." + c).alias(c) for c in GEO]))


def location_increment(subjects: DataFrame, existing: DataFrame) -> DataFrame:
    """Location changes over only the subject rows modified at or after the target's newest time.

    The mark is a scalar subquery over the target, evaluated once by Spark
    (no join, nothing collected to the driver).  An empty target, or a NULL
    mark, means a full load.
    """
    mark = existing.agg(F.max("src_last_modified_at")).scalar()
    modified = utc_timestamp(F.col("last_modified_at"))
    return location_changes(subjects.where(mark.isNull() | (modified >= mark)))


def location_changes_upsert(subjects: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored location table merged with this run's increment by location id."""
    inc = location_increment(subjects, stored).alias("n")
    old = stored.select(*LOCATION_CHANGE_COLUMNS).alias("o")
    j = old.join(inc, F.col("o.location_id") == F.col("n.location_id"), "full")

    def pick(c):
        return F.coalesce(F.col("o." + c), F.col("n." + c)).alias(c)

    created = F.least(F.col("o.src_created_timestamp"), F.col("n.src_created_timestamp"))
    modified = F.greatest(F.col("o.src_last_modified_at"), F.col("n.src_last_modified_at"))
    merged = j.select(pick("location_id"), *[pick(c) for c in GEO],
                      created.alias("src_created_timestamp"),
                      modified.alias("src_last_modified_at"))
    return merged.withColumn("op_type", change_type(F.col("src_last_modified_at"),
                                                    F.col("src_created_timestamp")))

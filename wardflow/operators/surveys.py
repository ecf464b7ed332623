"""Survey staging: typed encounters and subjects, and latest-per-content deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import (change_type, is_empty_object, normalized_json,
                                        utc_timestamp)
from wardflow.functions.observations import business_date, parse_observations
from wardflow.sources.schemas import AUDIT_DDL

ENCOUNTER_COLUMNS = [
    "id", "audit", "username", "voided", "subject_id", "external_id", "subject_type",
    "observations", "encounter_type", "cancel_location", "cancel_date_time",
    "last_modified_at", "encounter_location", "max_scheduled_date", "cancel_observations",
    "encounter_date_time", "subject_external_id", "earliest_scheduled_date", "op_type",
    "meeting_date",
]

SUBJECT_COLUMNS = [
    "id", "audit", "username", "groups", "voided", "location", "relatives", "catchments",
    "encounters", "enrolments", "external_id", "subject_type", "observations",
    "last_modified_at", "registration_date", "op_type",
]

# Columns that do not take part in the content key of a submission: a
# re-submission gets a new id, audit and modification time, and the same
# content filed for another subject is still the same report.
DEDUP_EXCLUDED = ("id", "audit", "subject_id", "last_modified_at")
DEDUP_KEY = [c for c in ENCOUNTER_COLUMNS if c not in DEDUP_EXCLUDED]
DEDUP_TIMES = ("cancel_date_time", "max_scheduled_date", "encounter_date_time", "earliest_scheduled_date")


def audit_struct(audit_text):
    return F.from_json(audit_text, AUDIT_DDL)


def normalize_encounters(encounters: DataFrame) -> DataFrame:
    """Type raw submissions: parse timestamps, derive author, change type and business date.

    One output row per input row.
    """
    staged = encounters.select(
        F.col("ID").alias("id"), "audit", F.col("Voided").alias("voided"),
        F.col("Subject_ID").alias("subject_id"), F.col("External_ID").alias("external_id"),
        F.col("Subject_type").alias("subject_type"), "observations",
        F.col("Encounter_type").alias("encounter_type"),
        F.col("Cancel_location").alias("cancel_location"),
        F.col("Encounter_location").alias("encounter_location"),
        F.col("cancelObservations").alias("cancel_observations"),
        F.col("Subject_external_ID").alias("subject_external_id"),
        utc_timestamp(F.col("Cancel_date_time")).alias("cancel_date_time"),
        utc_timestamp(F.col("last_modified_at")).alias("last_modified_at"),
        utc_timestamp(F.col("Max_scheduled_date")).alias("max_scheduled_date"),
        utc_timestamp(F.col("Encounter_date_time")).alias("encounter_date_time"),
        utc_timestamp(F.col("Earliest_scheduled_date")).alias("earliest_scheduled_date"),
        audit_struct(F.col("audit")).alias("_audit"),
        parse_observations(F.col("observations")).alias("_obs"),
    )
    return staged.select(
        *[c for c in ENCOUNTER_COLUMNS if c not in ("username", "op_type", "meeting_date")],
        F.col("_audit").getField("Created by").alias("username"),
        change_type(F.col("last_modified_at"),
                    utc_timestamp(F.col("_audit").getField("Created at"))).alias("op_type"),
        business_date(F.col("encounter_type"), "_obs",
                      is_empty_object(F.col("observations"))).alias("meeting_date"),
    ).select(*ENCOUNTER_COLUMNS)


def normalize_subjects(subjects: DataFrame) -> DataFrame:
    """Type raw subject registrations: parse timestamps, derive author and change type."""
    audit = audit_struct(F.col("audit"))
    modified = utc_timestamp(F.col("last_modified_at"))
    return subjects.select(
        F.col("ID").alias("id"), "audit", audit.getField("Created by").alias("username"),
        F.col("Groups").alias("groups"), F.col("Voided").alias("voided"), "location",
        "relatives", "catchments", "encounters", "enrolments",
        F.col("External_ID").alias("external_id"), F.col("Subject_type").alias("subject_type"),
        "observations", modified.alias("last_modified_at"),
        utc_timestamp(F.col("Registration_date")).alias("registration_date"),
        change_type(modified, utc_timestamp(audit.getField("Created at"))).alias("op_type"),
    )


def content_digest() -> Column:
    """SHA-256 of a typed submission's content key.

    Every part is written with its length, so different contents give different
    text, and NULL differs from empty text.
    """
    parts = []
    for c in DEDUP_KEY:
        if c == "observations":
            text = normalized_json(F.col(c))
        else:
            text = (F.unix_micros(c) if c in DEDUP_TIMES else F.col(c)).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def latest_first() -> Column:
    """Smallest for the row to keep: NULL time first, then the latest time, then the smallest id."""
    modified = F.col("last_modified_at")
    return F.struct(modified.isNotNull().alias("k0"), F.negative(F.unix_micros(modified)).alias("k1"),
                    F.col("id").alias("k2"))


def dedup_encounters(normalized: DataFrame) -> DataFrame:
    """Keep the latest submission per content key.

    The key is every typed column except id, audit, subject_id and
    last_modified_at; observations compare as JSON values.  The kept row has
    the greatest last_modified_at (NULL counts as greatest), ties going to the
    smallest id.  Written as a grouped ``min_by`` rather than a window so that
    exact repeats collapse in the map-side partial aggregate before the
    shuffle.  Rows are sorted and shuffled by a short digest of the key; form and
    date are grouping columns too, so that filters on them reach the scan.

    That partial aggregate sorts a task's whole rows.  They are first dealt out
    in parts of about one size, else a task would sort as much as the largest
    input file or row group holds.
    """
    kept = (normalized.hint("rebalance", "id").groupBy("encounter_type", "meeting_date", content_digest().alias("_digest"))
            .agg(F.min_by(F.struct(*[c for c in ENCOUNTER_COLUMNS if c not in ("encounter_type", "meeting_date")]),
                          latest_first()).alias("_row")))
    return kept.select("encounter_type", "meeting_date", "_row.*").select(*ENCOUNTER_COLUMNS, F.lit(1).alias("row_number"))

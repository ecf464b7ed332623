"""Column expressions: timestamps, epochs, hashed keys, month labels, tenant ids.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that stands for NULL inside a surrogate key, so that NULL parts
# still produce a stable hash.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"

# Month abbreviations used by the survey forms, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_EPOCH_NTZ = _dt.datetime(1970, 1, 1)

#: Characters that count as white space around typed-in text.
WHITE = " \t\n\x0b\f\r"


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 UTC text (with or without fraction) -> TIMESTAMP; bad text -> NULL."""
    return text.try_cast("timestamp")


def wall_clock(text: Column) -> Column:
    """ISO-8601 text -> TIMESTAMP_NTZ holding the written wall-clock time."""
    return text.try_cast("timestamp_ntz")


def text_date(text: Column) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DDT00:00:00.000Z' -> DATE; anything else -> NULL."""
    return text.try_cast("date")


def change_type(modified: Column, created: Column) -> Column:
    """'C' when modified equals created, 'U' when later, else 'NA' (NULLs included)."""
    return (F.when(modified == created, F.lit("C"))
            .when(modified > created, F.lit("U"))
            .otherwise(F.lit("NA")))


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts marked."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def epoch_ms_rounded_ntz(ms: Column) -> Column:
    """Epoch milliseconds -> UTC wall-clock TIMESTAMP_NTZ rounded to the second, halves up."""
    seconds = F.floor((ms + F.lit(500)) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def epoch_ms_utc_date(ms: Column) -> Column:
    """Epoch milliseconds -> the UTC calendar date, truncating (no rounding)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def epoch_ms_timestamp(ms: Column) -> Column:
    """Epoch milliseconds -> TIMESTAMP (an instant)."""
    return F.timestamp_millis(ms)


def month_abbreviation(d: Column) -> Column:
    """'Jan'..'Dec' for a date (locale independent)."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d))


def month_name(d: Column) -> Column:
    """Full English month name, 'January'..'December'."""
    return F.date_format(d, "MMMM")


def month_label(d: Column) -> Column:
    """Sortable month label: 'MM - ' then the month name blank-padded to nine characters."""
    return F.concat(F.date_format(d, "MM"), F.lit(" - "), F.rpad(F.date_format(d, "MMMM"), 9, " "))


def ward_code(ward_name: Column) -> Column:
    """'w' plus characters 2-3 of the ward name with digits 0-9 mapped to a-j."""
    return F.concat(F.lit("w"), F.translate(F.substring(ward_name, 2, 2), "0123456789", "abcdefghij"))


def tenant_id(district: Column, block: Column, gp: Column, ward_name: Column) -> Column:
    """Billing tenant id of a ward: 'br.' + lower(district) + lower(block) + lower(GP without spaces) + ward code.

    Any NULL part makes the id NULL.
    """
    return F.concat(F.lit("br."), F.lower(district), F.lower(block),
                    F.lower(F.replace(gp, F.lit(" "), F.lit(""))), ward_code(ward_name))


def month_start(d: Column) -> Column:
    """Day 1 of the month of a date."""
    return F.trunc(d, "month").cast("date")


def normalized_json(text: Column) -> Column:
    """Canonical JSON text (sorted keys, no spacing); unreadable text is kept as written."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def is_empty_object(text: Column) -> Column:
    """True for a JSON object with no keys (any spacing); NULL for NULL."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.regexp_like(text, F.lit(r"^\s*\{\s*\}\s*$")))

"""Observation keys of the five survey forms and how they are read.

The keys are part of the input format and are kept exactly as the forms
write them, misspellings included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.columns import text_date

# Form (encounter type) names as submitted.
LOG_BOOK = "Log book record"
COMMITTEE_MEETING = "WIMC meeting"
COMMUNITY_MEETING = "Jal Chaupal"
WATER_QUALITY = "Water Quality testing"
TANK_CLEANING = "Tank Cleaning"
FORMS = (LOG_BOOK, COMMITTEE_MEETING, COMMUNITY_MEETING, WATER_QUALITY, TANK_CLEANING)

# Observation keys read by the facts.
REPORTING_YEAR = "Reporting Year"
REPORTING_MONTH = "Reporting month"
DAYS_NO_WATER = "For how many days was water not supplied in the ward"
REASONS_NO_WATER = "What were the reasons for not supplying water"
COMMUNITY_DATE = "Date of jal chaupal"
COMMUNITY_PARTICIPANTS = "How many participants attended the meeting"
WOMEN_PARTICIPANTS = "How many women participants attended the meeting"
COMMUNITY_PHOTO_PROCEEDINGS = "Take picture of the Jal Chuapal proceedings"
COMMUNITY_PHOTO_ATTENDANCE = "Take a picture of the Jal Chaupal when there is maximum attendance"
COMMITTEE_DATE = "Date of WIMC meeting"
COMMITTEE_MEMBERS = "How many members attended the meeting"
COMMITTEE_PHOTO_REGISTER = "Take picture of the WIMC meeting register with the minutes"
COMMITTEE_PHOTO_ATTENDANCE = "Take a picture of the meeting WIMC when there is maximum attendance"
TANK_CLEANING_DATE = "Date of tank cleaning"
TEST_DATE = "Date of testing"
REMARKS = "Remarks"

# Water-quality parameters: observation key, printed label, printed limit.
# The labels (some with a trailing space) and limits are output values.
WATER_PARAMETERS = [
    ("PH", "पीएच", "6.5-8.5"),
    ("Total Hardness", "टोटल हार्डनेस ", "< 600"),
    ("Total Alkalnity", "टोटल एल्कॉनिटी", "< 600"),
    ("Chloride", "क्लोराइड", "< 1000"),
    ("Nitrate", "नाइट्रेट", "< 45"),
    ("Arsenic", "आर्सेनिक ", "< 0.01"),
    ("Fluoride", "फ्लोराइड", "< 1.5"),
    ("Iron", "आयरन ", "< 1"),
    ("Bacteriological Contamination", "बैक्टीरियोलॉजिकल संदूषण", "Absent"),
]
BACTERIA = "Bacteriological Contamination"

# Jal Chaupal attendance bands and the number each stands for.
ATTENDANCE_BANDS = {
    "Less than 25": 25,
    "25 - 40": 40,
    "40 - 60": 60,
    "60 - 80": 80,
    "More than 80": 80,
}

# Form -> observation key holding its business date (log books use year and month).
FORM_DATE_KEYS = {
    COMMITTEE_MEETING: COMMITTEE_DATE,
    COMMUNITY_MEETING: COMMUNITY_DATE,
    WATER_QUALITY: TEST_DATE,
    TANK_CLEANING: TANK_CLEANING_DATE,
}

OBSERVATION_KEYS = sorted({
    REPORTING_YEAR, REPORTING_MONTH, DAYS_NO_WATER, REASONS_NO_WATER, COMMUNITY_DATE,
    COMMUNITY_PARTICIPANTS, WOMEN_PARTICIPANTS, COMMUNITY_PHOTO_PROCEEDINGS,
    COMMUNITY_PHOTO_ATTENDANCE, COMMITTEE_DATE, COMMITTEE_MEMBERS, COMMITTEE_PHOTO_REGISTER,
    COMMITTEE_PHOTO_ATTENDANCE, TANK_CLEANING_DATE, TEST_DATE, REMARKS,
    *[p[0] for p in WATER_PARAMETERS],
})

# Every value is read as text: numbers keep their written digits, nested
# lists come back as JSON text, and casts happen afterwards so that quoted
# numbers ("12") are accepted like bare ones.
OBSERVATIONS_DDL = ", ".join(f"`{k}` string" for k in OBSERVATION_KEYS)


def parse_observations(text: Column) -> Column:
    """Observation JSON text -> struct of the known keys as text (one parse per row)."""
    return F.from_json(text, OBSERVATIONS_DDL)


def obs(struct_col: str, key: str) -> Column:
    """One observation value (text) from a parsed observation struct column."""
    return F.col(struct_col).getField(key)


def as_int(text: Column) -> Column:
    return text.try_cast("int")


def as_double(text: Column) -> Column:
    return text.try_cast("double")


def month_number(abbreviation: Column) -> Column:
    """1..12 for 'Jan'..'Dec' (exact case); NULL otherwise."""
    names = F.array(*[F.lit(m) for m in ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                                         "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")])
    pos = F.array_position(names, abbreviation)
    return F.when(pos > 0, pos.cast("int"))


def log_book_date(year_text: Column, month_text: Column) -> Column:
    """Day 1 of the reporting month; unknown month text means January, no year gives NULL."""
    year = as_int(year_text)
    month = F.coalesce(month_number(month_text), F.lit(1))
    return F.when(year.between(1, 9999), F.make_date(year, month, F.lit(1)))


def business_date(encounter_type: Column, parsed: str, empty: Column) -> Column:
    """The date a submission reports on, per form; NULL for empty observations or other forms."""
    expr = F.when(F.lit(False), F.lit(None).cast("date"))
    for form, key in FORM_DATE_KEYS.items():
        expr = expr.when(encounter_type == form, text_date(obs(parsed, key)))
    expr = expr.when(encounter_type == LOG_BOOK,
                     log_book_date(obs(parsed, REPORTING_YEAR), obs(parsed, REPORTING_MONTH)))
    return F.when(empty, F.lit(None).cast("date")).otherwise(expr)

"""The field-user roster as exported from its spreadsheet.

The export has four text columns with spreadsheet headers; this reader
maps them onto the roster table the warehouse uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spreadsheet headers (spelling as exported) and the roster column each becomes.
EXPORT_HEADERS = {
    "AVNI Username": "survey_username",
    "Username": "display_name",
    "Mobile Numbers": "mobile_numbers",
    "Catchement( Dist, Block, GP, Ward)": "catchment",
}

EXPORT_SCHEMA = StructType([StructField(h, StringType(), True) for h in EXPORT_HEADERS])


def read_roster_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster CSV export (header row, all text) as the roster table."""
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("enforceSchema", False).schema(EXPORT_SCHEMA).csv(path))
    return raw.select(*[F.col(f"`{h}`").alias(c) for h, c in EXPORT_HEADERS.items()])

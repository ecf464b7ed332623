"""Explicit schemas of the raw inputs and of the JSON documents inside them.

Reading with a declared schema avoids a schema-inference pass over the files
and pins the types that the operators rely on.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, StringType, StructField, StructType,
                               TimestampType)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ENCOUNTERS = StructType(
    _strings("ID", "Subject_ID", "External_ID", "Subject_external_ID", "Subject_type",
             "Encounter_type")
    + [StructField("Voided", BooleanType(), True)]
    + _strings("audit", "observations", "cancelObservations", "Cancel_location",
               "Encounter_location", "last_modified_at", "Encounter_date_time",
               "Cancel_date_time", "Max_scheduled_date", "Earliest_scheduled_date"))

SUBJECTS = StructType(
    _strings("ID", "External_ID", "Subject_type")
    + [StructField("Voided", BooleanType(), True)]
    + _strings("audit", "location", "Groups", "relatives", "catchments", "encounters",
               "enrolments", "observations", "Registration_location", "last_modified_at",
               "Registration_date"))

ROSTER = StructType(_strings("survey_username", "display_name", "mobile_numbers", "catchment"))

# Every billing table holds one JSON document per loaded row.
DOCUMENT_TABLE = StructType([
    StructField("load_id", StringType(), True),
    StructField("data", StringType(), True),
    StructField("loaded_at", TimestampType(), True),
])

BILLING_TABLES = ("bills", "demands", "payments", "tenant_expenses", "water_connections")
SURVEY_TABLES = ("encounters", "subjects")

RAW_SCHEMAS: dict[str, StructType] = {
    "encounters": ENCOUNTERS,
    "subjects": SUBJECTS,
    "roster": ROSTER,
    **{name: DOCUMENT_TABLE for name in BILLING_TABLES},
}

# JSON shapes.  Amounts are read as text and then cast to decimal(24,4): that takes
# JSON numbers and quoted decimal text exactly, and "12,5" is NULL, not 125.  Epoch fields and child arrays
# are read as text first: a string field captures a nested array as its JSON
# text and a quoted array as its inner text, so one rule parses both forms.

AUDIT_DDL = ("`Created by` string, `Created at` string, "
             "`Last modified by` string, `Last modified at` string")

LOCATION_DDL = "`Ward` string, `Block` string, `District` string, `Gram Panchayat` string"

AMOUNT = "decimal(24,4)"

BILL_DDL = (f"id string, tenantId string, consumerCode string, billNumber string, "
            f"mobileNumber string, billDate string, totalAmount string, billDetails string")
BILL_DETAIL_DDL = (f"array<struct<id:string, demandId:string, amount:string, "
                   f"fromPeriod:string, toPeriod:string>>")

DEMAND_DDL = ("id string, status string, tenantId string, consumerCode string, "
              "taxPeriodFrom string, taxPeriodTo string, "
              "auditDetails struct<lastModifiedTime:string>, demandDetails string")
DEMAND_DETAIL_DDL = f"array<struct<id:string, taxAmount:string>>"

PAYMENT_DDL = (f"id string, tenantId string, mobileNumber string, payerId string, "
               f"transactionNumber string, totalDue string, totalAmountPaid string, "
               f"transactionDate string, auditDetails struct<lastModifiedTime:string>, "
               f"paymentDetails string")
PAYMENT_DETAIL_DDL = (f"array<struct<id:string, billId:string, receiptNumber:string, "
                      f"receiptDate:string, totalDue:string, totalAmountPaid:string, "
                      f"bill:struct<billNumber:string, consumerCode:string>>>")

EXPENSE_AMOUNT_KEYS = ("salary", "billsPaid", "amountPaid", "totalBills", "amountUnpaid",
                       "pendingBills", "electricityBill", "totalExpenditure")
EXPENSE_DDL = ("tenantId string, fromDate string, toDate string, OMMisc string, "
               + ", ".join(f"{k} string" for k in EXPENSE_AMOUNT_KEYS))

CONNECTION_DDL = (f"id string, status string, tenantId string, propertyId string, "
                  f"connectionNo string, connectionType string, applicationNo string, "
                  f"advance string, arrears string, penalty string, connectionHolders string")
CONNECTION_HOLDER_DDL = "array<struct<uuid:string, name:string, gender:string, mobileNumber:string>>"

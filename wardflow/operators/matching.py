"""Rows that belong together without a shared key: payments and bills, mistyped logins, successive statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import WHITE, epoch_ms_rounded_ntz
from wardflow.operators.billing import _doc, epoch, parse_document, payment_lines
from wardflow.sources import schemas as S


def _last_loaded(*ties: str) -> Column:
    return F.struct(F.negative(F.unix_micros("loaded_at")), "load_id", *ties)


def payment_bill_matches(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Each payment with the bill it names, or else the consumer's latest bill up to the day it was made.

    The latest bill is found by one sort of bills and payments together: a
    payment takes the last bill that comes before it.
    """
    kept = ["paymentid", "paymentdetailid", "consumercode", "paymentdate", F.col("totalpaymentdetailpaid").alias("amount"), "billid"]
    paid = (payment_lines(payments, with_load=True).withColumn("place", F.monotonically_increasing_id())  # grows along a payment's details
            .groupBy("paymentid", "paymentdetailid").agg(F.min_by(F.struct(*kept[2:]), _last_loaded("place")).alias("_p"))
            .select("paymentid", "paymentdetailid", "_p.*"))
    billed = (parse_document(bills, S.BILL_DDL).select(
        _doc("id").alias("billid"), _doc("consumerCode").alias("consumercode"),
        epoch_ms_rounded_ntz(epoch(_doc("billDate"))).alias("billdate"), "load_id", "loaded_at").where("billid is not null")
        .groupBy("billid").agg(F.min_by(F.struct("consumercode", "billdate"), _last_loaded()).alias("_b")).select("billid", "_b.*"))
    named = paid.join(billed.select("billid", "billdate", F.lit(True).alias("named")), "billid", "left")
    placed = F.col("named").isNull() & F.col("consumercode").isNotNull() & F.col("paymentdate").isNotNull()
    # Of bills of one moment the smallest id comes last, and payments come after them.
    events = named.where(placed).select("*", F.col("paymentdate").alias("at"), F.lit(1).alias("kind")).drop("billdate", "billid").unionByName(
        billed.where("consumercode is not null and billdate is not null").select(
            "consumercode", F.col("billdate").alias("at"), F.lit(0).alias("kind"), F.struct("billid", "billdate").alias("bill")),
        allowMissingColumns=True)
    before = Window.partitionBy("consumercode").orderBy("at", "kind", F.desc("bill.billid")).rowsBetween(Window.unboundedPreceding, 0)
    latest = events.withColumn("bill", F.last("bill", ignorenulls=True).over(before)).where("kind = 1").select(
        *paid.columns[:-1], F.when(F.col("bill").isNull(), "none").otherwise("latest").alias("match"), "bill.billid", "bill.billdate")
    others = named.where(~placed).select(
        *paid.columns[:-1], F.when(F.col("named"), "named").otherwise("none").alias("match"),
        F.when(F.col("named"), F.col("billid")).alias("billid"), "billdate")
    return latest.unionByName(others).select(
        "paymentid", "paymentdetailid", "consumercode", "paymentdate", "amount", "match", F.col("billid").alias("matched_billid"), "billdate",
        F.datediff(F.to_date("paymentdate"), F.to_date("billdate")).alias("days_after_bill"))


def _login(column: str) -> Column:
    return F.lower(F.btrim(F.col(column), F.lit(WHITE)))


def _shortened(login: str, edits: int) -> Column:
    """The login with up to ``edits`` characters left out, in every way."""
    found = F.array(F.col(login))
    for _ in range(edits):
        shorter = F.transform(found, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))
        found = F.array_union(found, F.flatten(shorter))
    return found


def roster_login_matches(roster: DataFrame, normalized: DataFrame, max_edits: int = 2) -> DataFrame:
    """Rostered logins with the login that files surveys, equal or mistyped by up to ``max_edits`` characters.

    Two logins within that many edits are equal once each lost at most as many
    characters, so near logins meet in a join on such shortened forms.
    """
    rostered = roster.select(_login("survey_username").alias("survey_username")).where("survey_username != ''").distinct()
    filing = (normalized.select(_login("username").alias("username"), "id").where("username != ''")
              .groupBy("username").agg(F.count_distinct("id").alias("submissions")))
    exact = rostered.join(filing, F.col("survey_username") == F.col("username"), "left")
    free = filing.join(rostered, F.col("username") == F.col("survey_username"), "left_anti")
    edits = F.levenshtein("survey_username", "username")
    close = (exact.where("username is null").select("survey_username", F.explode(_shortened("survey_username", max_edits)).alias("form"))
             .join(free.select("*", F.explode(_shortened("username", max_edits)).alias("form")), "form")
             .withColumn("edits", edits).where(F.col("edits") <= max_edits)
             .groupBy("survey_username").agg(F.min(F.struct("edits", "username", "submissions")).alias("near")))
    return exact.join(close, "survey_username", "left").select(
        "survey_username",
        F.when(F.col("username").isNotNull(), "exact").when(F.col("near").isNotNull(), "close").otherwise("none").alias("match"),
        F.coalesce("username", "near.username").alias("username"),
        F.when(F.col("username").isNotNull(), 0).otherwise(F.col("near.edits")).alias("edits"),
        F.coalesce("submissions", "near.submissions", F.lit(0)).alias("submissions"))


def connection_status_history(water_connections: DataFrame) -> DataFrame:
    """Unbroken runs of a connection's status, each from its first load until the next run begins."""
    loads = (parse_document(water_connections, S.CONNECTION_DDL)
             .select(_doc("connectionNo").alias("connectionno"), _doc("status").alias("status"), "load_id", "loaded_at")
             .where("connectionno is not null").groupBy("connectionno", "loaded_at").agg(F.min_by(F.struct("status"), "load_id").alias("_s"))
             .select("connectionno", "loaded_at", "_s.status"))
    order = Window.partitionBy("connectionno").orderBy("loaded_at")
    starts = (F.row_number().over(order) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(order))
    runs = (loads.withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("connectionno", "run").agg(F.min("loaded_at").alias("valid_from"), F.min("status").alias("status"), F.count("*").alias("loads")))
    return runs.select("connectionno", "status", "valid_from",
                       F.lead("valid_from").over(Window.partitionBy("connectionno").orderBy("run")).alias("valid_to"), "loads")

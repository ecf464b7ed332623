"""Streaming jobs: deduplicated submissions, the paid side of the ledger, the supply log.

Sources are Parquet folders (or files) read with declared schemas.  State
lives in Spark's state store under the checkpoint folder; there is no
watermark because a late row must still replace or add to its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import observations as ob
from wardflow.functions.columns import epoch_ms_utc_date
from wardflow.operators import billing, dimensions, facts, surveys
from wardflow.operators.marts import paid_by_month
from wardflow.operators.surveys import ENCOUNTER_COLUMNS
from wardflow.sources.schemas import DEMAND_DDL, DEMAND_DETAIL_DDL, DOCUMENT_TABLE, ENCOUNTERS
from wardflow.streaming import changelog
from wardflow.streaming.changelog import KEPT, KEY

PAIR_COLUMNS = ["demandid", "paymentid", "paymentdetailid", "consumercode", "demandtodate", "paymentdate", "matched_at"]


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def latest_per_content(encounter_stream: DataFrame, form: str | None = None) -> DataFrame:
    """Streaming latest-per-content aggregation over raw encounter rows (update mode)."""
    norm = surveys.normalize_encounters(encounter_stream)
    if form is not None:
        norm = norm.where(F.col("encounter_type") == form)
    return (norm.groupBy(surveys.content_digest().alias(KEY))
            .agg(F.min_by(F.struct(*ENCOUNTER_COLUMNS), surveys.latest_first()).alias("_row"))
            .select(KEY, "_row.*", F.lit(1).alias("row_number")))


def _run(query, checkpoint: str, until_done: bool):
    q = query.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if until_done else q.trigger(processingTime="1 minute")
    handle = q.start()
    if until_done:
        handle.awaitTermination()
    return handle


def encounters_stream_dedup(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            until_done: bool = True, max_files: int | None = None,
                            file_glob: str | None = None):
    """Maintain the deduplicated submissions while encounter rows arrive."""
    root = f"{out_dir}/dedup_encounters_log"
    latest = latest_per_content(read_stream(spark, source, ENCOUNTERS, max_files, file_glob))
    query = (latest.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: changelog.write_batch(df, root, bid)))
    return _run(query, checkpoint, until_done)


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current_rows(spark, f"{out_dir}/dedup_encounters_log",
                             ENCOUNTER_COLUMNS + ["row_number"])


def payments_stream_ledger(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           until_done: bool = True, max_files: int | None = None,
                           file_glob: str | None = None):
    """Keep the paid side of the monthly ledger current as payment documents arrive."""
    root = f"{out_dir}/paid_by_month_log"
    lines = billing.payment_lines(read_stream(spark, source, DOCUMENT_TABLE, max_files, file_glob))
    paid = paid_by_month(lines)
    keyed = paid.withColumn(KEY, F.to_json(F.struct(
        "consumercode", "tenantid", "reporting_month", "reporting_year")))
    query = (keyed.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: changelog.write_batch(df, root, bid)))
    return _run(query, checkpoint, until_done)


def read_paid_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    df = changelog.current_rows(spark, f"{out_dir}/paid_by_month_log",
                           ["consumercode", "tenantid", "reporting_month", "reporting_year",
                            "meeting_date", "amount_paid"])
    return df.withColumn("amount_paid", F.col("amount_paid").cast("decimal(34,4)"))


def supply_log_stream(spark: SparkSession, source: str, subjects: DataFrame, out_dir: str,
                      checkpoint: str, until_done: bool = True, max_files: int | None = None,
                      file_glob: str | None = None):
    """Produce the supply log fact while encounter rows arrive; subjects are read whole.

    Each batch recomputes the fact rows of the content keys whose kept
    submission changed; a key whose new submission yields no fact row is
    written without one, so its old rows disappear.
    """
    root = f"{out_dir}/supply_log_log"
    subjects_norm = surveys.normalize_subjects(subjects)
    bridge = dimensions.subject_bridge(subjects)
    latest = latest_per_content(read_stream(spark, source, ENCOUNTERS, max_files, file_glob),
                                ob.LOG_BOOK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice below
        base = dimensions.form_base(batch, subjects_norm, bridge)
        rows = facts.supply_log_fact(base, carry=(KEY,)).withColumn(KEPT, F.lit(True))
        changelog.write_batch(batch.select(KEY).join(rows, KEY, "left"), root, batch_id)
        batch.unpersist()

    query = latest.writeStream.outputMode("update").foreachBatch(handle)
    return _run(query, checkpoint, until_done)


def read_supply_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current_rows(spark, f"{out_dir}/supply_log_log", facts.SUPPLY_LOG_COLUMNS)


def charge_payment_stream(spark: SparkSession, demands: str, payments: str, out_dir: str, checkpoint: str,
                          max_wait_days: int = 90, max_late_days: int = 30, until_done: bool = True, max_files: int | None = None):
    """Pair charges with the payments of the month after them while documents of both arrive.

    Either may come first, up to ``max_wait_days`` before the other.  Spark then
    forgets it, once nothing loaded up to ``max_late_days`` before the newest
    document can still arrive.
    """
    late = f"{max_late_days} days"
    # A document's lines share its consumer and period, so a document with lines is one charge.
    charges = (billing.parse_document(read_stream(spark, demands, DOCUMENT_TABLE, max_files), DEMAND_DDL)
               .where(F.size(F.from_json("_doc.demandDetails", DEMAND_DETAIL_DDL)) > 0)
               .select(F.col("_doc.id").alias("demandid"), F.col("_doc.consumerCode").alias("consumer"),
                       epoch_ms_utc_date(billing.epoch(F.col("_doc.taxPeriodTo"))).alias("demandtodate"), F.col("loaded_at").alias("charged_at"))
               .withColumn("due", F.add_months(F.trunc("demandtodate", "month"), 1)).withWatermark("charged_at", late))
    paid = (billing.payment_lines(read_stream(spark, payments, DOCUMENT_TABLE, max_files), with_load=True)
            .select("paymentid", "paymentdetailid", "consumercode", "paymentdate", F.col("loaded_at").alias("paid_at"))
            .withWatermark("paid_at", late))
    wait = F.expr(f"interval {max_wait_days} days")
    pairs = charges.join(paid, (F.col("consumer") == F.col("consumercode")) & (F.col("due") == F.trunc("paymentdate", "month"))
                         & (F.col("paid_at") >= F.col("charged_at") - wait) & (F.col("paid_at") <= F.col("charged_at") + wait))
    found = pairs.select(*PAIR_COLUMNS[:-1], F.greatest("charged_at", "paid_at").alias("matched_at"))
    query = (found.writeStream.outputMode("append")
             .foreachBatch(lambda df, bid: changelog.write_batch(df, f"{out_dir}/charge_payment_pairs", bid)))
    return _run(query, checkpoint, until_done)


def read_charge_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each pair once, as it was first matched, whatever was loaded again since."""
    key, rest = PAIR_COLUMNS[:3], PAIR_COLUMNS[3:]
    first = F.min(F.struct("matched_at", *rest[:-1])).alias("_m")
    return spark.read.parquet(f"{out_dir}/charge_payment_pairs").groupBy(*key).agg(first).select(*key, *(f"_m.{c}" for c in rest))

"""The rows that streaming micro-batches change, and the current table they add up to.

Each micro-batch writes the current rows of every key it changed to a folder of
its own, ``batch=<id>``.  A batch that is retried after a stop replaces its
folder with the same rows, and the stream's checkpoint records which batches
are done, so a restart neither loses nor repeats changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = "_k"
KEPT = "_kept"


def write_batch(changed: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows, in place of an earlier try of the same batch."""
    changed.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def current_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Per key, the rows of the newest batch that changed it.

    Where batches have a ``_kept`` column, a row without it says that its key has no rows any more.
    """
    changes = spark.read.parquet(root)
    newest = Window.partitionBy(KEY).orderBy(F.desc("batch"))
    current = changes.withColumn("_age", F.rank().over(newest)).where("_age = 1")
    return (current.where(KEPT) if KEPT in changes.columns else current).select(*columns)

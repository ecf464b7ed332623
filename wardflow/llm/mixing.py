"""Mix sources of documents to target sizes by thresholds on a hash of the document.

Words are summed by source and hash bucket.  The running sums show in which
bucket a source's budget ends; only that bucket is split further, by the next
bits of the hash.  The mix is then a filter on the hash: nothing is sorted, and
a smaller budget takes a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.texts import free_name, stored

BITS = 10
LEVELS = 3
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
            most: float = 2.0) -> DataFrame:
    """Per source: its size, and a target by weight that never exceeds ``most`` times the size.

    ``sizes`` has one row per source (source, source_size).  Sources take the
    weights in turn, in code point order, null last.  The targets share
    ``share`` times all words; what a source can't take goes to the others by
    weight.  In order of size per weight, a source is full if the level that
    the rest would share lies above its own limit, so one pass finds all.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), "source")
    numbered = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        (F.row_number().over(order) - 1) % len(weights) + 1))
                .withColumn("most", F.col("source_size") * F.lit(float(most)))
                .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
                .withColumn("limit", F.col("most") / F.col("weight")))
    by_limit = Window.orderBy("limit", F.col("source").isNull(), "source")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    leveled = numbered.withColumn("level", level).withColumn("open", F.col("level") <= F.col("limit"))
    shared = F.min(F.when(F.col("open"), F.struct("limit", "level"))).over(everything)["level"]
    return leveled.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * shared, "most")).alias("target"))


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))


def thresholds(sized: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Per source: size, target, ``whole`` copies of every document, and the hash prefix below which there is one more.

    ``sized`` has source, size and hash.
    """
    size, target = F.col("source_size"), F.col("target")
    sources = stored(
        targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
        .withColumn("whole", F.when(size > 0, F.least(F.floor(target / size), F.lit(most))).otherwise(0).cast("int"))
        .withColumn("wanted", target - F.col("whole") * size), "mixing-sources")
    found = sources.select("source", "wanted", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        bits, last = BITS * level, level == LEVELS
        inside = sized.join(found, sized["source"].eqNullSafe(found["source"]))
        if level > 1:
            inside = inside.where(F.shiftrightunsigned("hash", 64 - bits + BITS) == F.col("prefix"))
        buckets = (inside.groupBy(sized["source"], "wanted", F.shiftrightunsigned("hash", 64 - bits).alias("bucket"))
                   .agg(F.sum("size").alias("words"))
                   .withColumn("running", F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))))
        # The last boundary is taken whole if its source then ends nearer to the target.
        fits = F.col("running") - (F.col("words") / 2 if last else 0) <= F.col("wanted")
        ends = buckets.groupBy("source", "wanted").agg(
            F.max(F.when(fits, F.col("running"))).alias("taken"),
            F.min(F.when(~fits, F.col("bucket"))).alias("boundary"), F.max("bucket").alias("highest"))
        found = stored(ends.select("source", (F.col("wanted") - F.coalesce("taken", F.lit(0))).alias("wanted"),
                                   F.coalesce("boundary", F.col("highest") + 1).alias("prefix")), f"mixing-{level}")
    return stored(sources.alias("s").join(found.alias("f"), F.expr("s.source <=> f.source"), "left")
                  .select("s.source", "source_size", "target", "whole", "prefix"), "thresholds")


def _copies(hashed: Column, plan: Column, most: int) -> Column:
    below = F.shiftrightunsigned(hashed, 64 - BITS * LEVELS) < plan["prefix"]
    return F.least(plan["whole"] + F.when(below, 1).otherwise(0), F.lit(most))


def _planned(rows: DataFrame, found: DataFrame, name: str = "mix_plan") -> DataFrame:
    """``rows`` with their source's thresholds in the struct ``name``; one row a source, so nothing is sorted."""
    plan = found.select(F.struct("*").alias(name))
    return rows.join(plan, rows["source"].eqNullSafe(plan[name]["source"]))


def measure(docs: DataFrame, seed: int = 7) -> DataFrame:
    """doc_id, source, size in words and hash of each document; a null text has no words."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       _hash(seed).alias("hash"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
        seed: int = 7) -> DataFrame:
    """How often the mix takes each document (``copies``), with its size and its source's size and target.

    ``docs`` needs doc_id, source and text; other columns are ignored.  Every
    document is taken floor(target / source size) times, and those below the
    source's threshold once more, never over ``most`` times.  Rows with equal
    identifiers and texts fall together.  A null source is a source.  Sources
    without words are left out of the mix (no copies).  An empty table gives an
    empty mix.
    """
    sized = stored(measure(docs, seed), "mixing")
    rows = _planned(sized, thresholds(sized, weights, share, most))
    return rows.select("doc_id", "source", "size", "mix_plan.source_size", "mix_plan.target",
                       _copies(F.col("hash"), F.col("mix_plan"), most).alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
          seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as the mix takes them, with all their columns."""
    found = thresholds(stored(measure(docs, seed), "mixing"), weights, share, most)
    plan, copy = free_name(docs, "mix_plan"), free_name(docs, "mix_copy")
    copies = F.array_repeat(F.lit(0), _copies(_hash(seed), F.col(plan), most))
    return _planned(docs, found, plan).select(*(docs[c] for c in docs.columns), F.explode(copies).alias(copy)).drop(copy)

"""Mix documents of many sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import WORD_PATTERN, read, running_totals
from meteoframe.session import written_table

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
# The mix holds this share of all words; no source gives more than MAX_REPEATS times its own.
SHARE = 1.5
MAX_REPEATS = 2
# Documents whose running total one task sums at a time.
ROWS_PER_BUCKET = 5_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: one row per source, with its size, row count and target.

    ``share`` of all words is dealt out by weight.  A source stops at
    ``max_repeats`` times its size and the rest is dealt again among the
    others, which ends at one common level: words per unit of weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    # The windows below see one row per source, never the documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sources
                .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
                .withColumn("cap", F.col("source_size") * float(max_repeats))
                .withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .withColumn("budget", F.sum("target").over(everything))
            .withColumn("all_rows", F.sum("n_rows").over(everything))
            .select("source", "source_size", "n_rows", "target", "budget", "all_rows"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per row of ``docs`` (``doc_id``, ``text`` and ``source``
    are read): doc_id, source, size, source_size, target, finish_time,
    times, taken.  Each source's documents queue in an order shuffled by
    ``seed``; after its last document a source starts over, at most
    ``max_repeats`` times.  A document's virtual finish time is the words its
    source has given by then, divided by the source's target.  All copies are
    sorted by that time across sources, and the mix ends where the total
    budget is reached.

    Null texts and texts without words have size 0 and are never taken.  A
    null source is a source of its own, last in order.  Repeated rows get equal
    decisions.  An empty table gives an empty plan.
    """
    sized = written_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                          .withColumn("place", F.xxhash64("doc_id", F.lit(seed))), "mixing-sizes")
    targets = source_targets(sized, weights, share, max_repeats).withColumnRenamed("source", "_source")
    # The order is a hash, so equal ranges of it hold about equally many documents.
    unit = F.col("place") / F.lit(2.0 ** 64) + 0.5
    queued = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("part", F.floor(unit * F.ceil(F.col("n_rows") / ROWS_PER_BUCKET))))
    queued = running_totals(queued, ["source"], "part", ["place"], "size", "given")
    timed = written_table(queued.withColumn("finish_time", F.when(F.col("target") > 0, F.col("given") / F.col("target")))
                          .withColumn("lap_time", F.when(F.col("target") > 0, F.col("source_size") / F.col("target")))
                          .drop("n_rows", "part", "given", "place"), "mixing-times")
    copies = (timed.where("size > 0")
              .select("size", "budget", "all_rows", "lap_time", "finish_time",
                      F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("lap"))
              .select("size", "budget", (F.col("finish_time") + F.col("lap") * F.col("lap_time")).alias("time"),
                      F.ceil(F.col("all_rows") * max_repeats / ROWS_PER_BUCKET).alias("parts"))
              .withColumn("part", F.floor(F.col("time") * F.col("parts"))))
    end = (running_totals(copies, [], "part", ["time"], "size", "total")
           .where(F.col("total") <= F.col("budget")).agg(F.max("time").alias("end")))
    times = sum(F.when(F.col("finish_time") + F.col("lap_time") * lap <= F.col("end"), 1).otherwise(0)
                for lap in range(max_repeats))
    return (timed.crossJoin(F.broadcast(end))  # a single row
            .withColumn("times", F.when(F.col("size") > 0, times).otherwise(0))
            .withColumn("taken", F.col("size") * F.col("times"))
            .select("doc_id", "source", "size", "source_size", "target", "finish_time", "times", "taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as planned, in the order of their finish times."""
    plan = (mixing_plan(docs, **options).where("times > 0")
            .select(F.xxhash64("doc_id", "source", "size").alias("_row"), "times", "finish_time",
                    (F.col("source_size") / F.col("target")).alias("_lap")).dropDuplicates(["_row"]))
    return (docs.select(F.xxhash64("doc_id", "source", word_count(F.col("text"))).alias("_row"), F.struct(*docs.columns).alias("given"))
            .join(plan, "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
            .withColumn("_time", F.col("finish_time") + F.col("_copy") * F.col("_lap"))
            .repartitionByRange("_time").sortWithinPartitions("_time")
            .select("given.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the ``documents`` table: words taken of each document against its source's target."""
    return mixing_plan(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish_time")

"""Mix sources to target weights, with a limit on how often a source may repeat.

Only built-in functions run here. A source's target is its weight's share of the total, at most
``max_epochs`` times its size; what the limit cuts off goes to the other sources by weight, until
none is above its limit. A document is then taken as many whole times as its source repeats, and
the fraction that remains comes from a seeded random order of the source's documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warbler.llm.tables import read_documents, written

MAX_EPOCHS = 3.0
#: The random order has 63 bits; its top 10 number the buckets that are summed first.
_BUCKET_SHIFT = 53


def word_count(text: Column) -> Column:
    """The number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_order(seed: int) -> Column:
    """A document's place in the random order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 1)


def sized_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``place`` in the random order, as a table."""
    return written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random_order(seed).alias("place")),
        "sized-documents",
    )


def rotating_weights(sized: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source``, ``weight``: the weights in turn for the sources in code point order, null last.
    The one window here has a row for each source."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sized.select("source").distinct().select("source", F.array(*map(F.lit, weights))[turn].alias("weight"))


def plan_mix(
    sized: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, total: float | None = None
) -> DataFrame:
    """One row for each source: ``source``, ``source_size``, ``target``, how many ``whole`` times to
    take its documents, and the ``cut``: documents up to that place come once more.

    ``total`` is the size of the mix and defaults to that of all sources. A source without a
    weight, with weight 0 or without words has target 0. If all limits together stay below
    ``total``, every source stops at its limit.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = written(
        sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
        ),
        "source-sizes",
    )
    level = _water_level(sources, max_epochs, total)
    target = F.least(F.col("weight") * level, F.col("source_size") * max_epochs) if level else F.lit(0.0)
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.greatest("source_size", F.lit(1)))).otherwise(0)
    targets = sources.select("source", "source_size", target.alias("target"), whole.cast("int").alias("whole"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # Sums of buckets show in which bucket the rest ends; only its documents are put in order.
    bucket = F.shiftright("place", _BUCKET_SHIFT)
    buckets = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = targets.withColumnRenamed("source", "_source").join(
        buckets, F.col("source").eqNullSafe(F.col("_source")) & F.expr("before <= rest and rest < before + n"), "left"
    )
    ends = written(ends.drop("source").withColumnRenamed("_source", "source"), "mix-targets")
    edge = ends.select(F.col("source").alias("_source"), F.col("bucket").alias("edge"), "before", "rest")
    inside = sized.join(F.broadcast(edge) if _few(edge) else edge, F.col("source").eqNullSafe(F.col("_source")) & (bucket == F.col("edge")))
    order = Window.partitionBy("source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("size") / 2
    last = inside.withColumn("middle", middle).where("middle <= rest").groupBy("_source").agg(F.max("place").alias("last"))
    # Without a bucket, the rest is the whole source, or the source has no words.
    up_to = F.coalesce("last", F.shiftleft(F.col("bucket"), _BUCKET_SHIFT) - 1, F.lit(-1))
    return written(
        ends.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "whole", up_to.alias("cut")
        ),
        "mix-plan",
    )


def _few(sources: DataFrame, most: int = 100_000) -> bool:
    """Whether a table with a row for each source is small enough to send to every task."""
    return sources.count() <= most


def _water_level(sources: DataFrame, max_epochs: float, total: float | None) -> float:
    """The target for each unit of weight. Each round takes the sources above their limit out and
    shares what is left among the others; three sums a round come to the driver."""
    limit, level, capped = F.col("source_size") * max_epochs, 0.0, -1
    while True:
        over = limit <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(over, limit).otherwise(0.0)).alias("full"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(over & (F.col("weight") > 0)).alias("capped"),
        ).first()
        if not row["open"]:
            return math.inf if capped >= 0 else 0.0
        if row["capped"] == capped:
            return level
        capped, level = row["capped"], ((row["size"] if total is None else total) - row["full"]) / row["open"]


def with_repetitions(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with its source's ``source_size`` and ``target`` and the number of ``repetitions``
    in the mix. Nothing but the plan moves if it has few sources. The seed must be the plan's. These
    three columns replace columns of ``docs`` with their names; all others pass through."""
    plan = plan.select(F.col("source").alias("_source"), F.struct("source_size", "target", "whole", "cut").alias("_plan"))
    docs = docs.drop("source_size", "target", "repetitions")
    joined = docs.join(F.broadcast(plan) if _few(plan) else plan, docs["source"].eqNullSafe(plan["_source"]))
    planned = F.col("_plan")
    repetitions = planned["whole"] + (random_order(seed) <= planned["cut"]).cast("int")
    return joined.select(
        *docs.columns, planned["source_size"].alias("source_size"), planned["target"].alias("target"), repetitions.alias("repetitions")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents, with source weights 1, 2, 3 in turn and at most three epochs,
    takes of each document: its size in words and the words taken, repeats counted. Rows with the
    same ``doc_id`` are taken alike; a null source is a source of its own."""
    sized = sized_documents(read_documents(spark, data_dir))
    mixed = with_repetitions(sized, plan_mix(sized, rotating_weights(sized)))
    taken = (F.col("size") * F.col("repetitions")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)

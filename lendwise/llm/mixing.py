"""Mixing sources to target weights, by weighted sampling without replacement.

Every document gets an exponential key, scaled by its quality weight: the
smaller the key, the earlier it is taken (Efraimidis and Spirakis). A source
whose target exceeds its size first contributes whole epochs; the rest of the
target is filled by the documents with the smallest keys.

No source is ever sorted as a whole. Sizes are summed per source and slice of
keys, a running total finds the slice in which the target is reached, and only
that slice is ordered. What is left is one key threshold per source, which any
document can be compared with on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.sources.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of keys for each unit of their logarithm.
SLICES = 1 << 10
#: One row per source is sent to every executor up to this many sources.
BROADCAST_SOURCES = 10_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """Between 0.05 and 1: falls with the number of symbols per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(word_count(text), F.lit(1)))


def sampling_key(weight: Column, seed: int) -> Column:
    """An exponential draw divided by ``weight``, fixed by ``doc_id`` and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(uniform) / weight


def key_slice() -> Column:
    """Slices of ``key`` in rising order; whatever the weights, none holds over a two-thousandth of a large source."""
    return F.floor(F.log("key") * SLICES).cast("int")


def cyclic_weights(documents: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source`` and ``weight``: the cycle's weights in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(weight) for weight in cycle])
    return documents.select("source").distinct().select("source", F.get(weights, F.pmod(place, F.lit(len(cycle)))).alias("weight"))


def source_targets(sizes: DataFrame, budget_share: float = 1.0, epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share ``budget_share`` of all sizes by weight. A source stops at
    ``epochs`` times its size and the excess goes to the others by weight, until
    none is above: with sources ordered by how soon they fill up, the first that
    can take its share of what is left fixes the rate for all that follow.
    """
    cap = F.col("source_size") * float(epochs)
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * budget_share
    open_sources = sizes.withColumn("cap", cap).withColumn("budget", budget).where("source_size > 0 and weight > 0")
    rated = (
        open_sources.withColumn("rate", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("settles", F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "rate")))
        .withColumn("settled", F.min("settles").over(everything))
    )
    target = F.coalesce(F.least("cap", F.col("settled.rate") * F.col("weight")), F.col("cap"))
    found = rated.select(F.col("source").alias("name"), target.alias("target"))
    return sizes.join(found, F.col("source").eqNullSafe(F.col("name")), "left").select(
        *sizes.columns, F.coalesce("target", F.lit(0.0)).alias("target")
    )


def source_cuts(sized: DataFrame, weights: DataFrame, budget_share: float = 1.0, epochs: int = 3) -> DataFrame:
    """``name``, ``source_size``, ``target``, whole ``epochs`` and where the fraction after them ends, per source.

    ``sized`` has ``source``, ``size`` and ``key`` of every document. The
    fraction ends at the document that brings it closest to the target.
    """
    sliced = sized.withColumn("slice", key_slice())
    per_slice = checkpointed(sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    sizes = per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    named = weights.select(F.col("source").alias("name"), "weight")
    sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = checkpointed(
        source_targets(sizes, budget_share, epochs)
        .withColumn("epochs", turns.cast("long"))
        .select(F.col("source").alias("name"), "source_size", "target", "epochs", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"))
    )
    same = F.col("source").eqNullSafe(F.col("name"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        per_slice.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .join(targets, same)
        .where("offset < rest and rest <= offset + slice_size")
        .select("name", F.col("slice").alias("last_slice"), "offset", "rest")
    )
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sliced.join(reached, same & (F.col("slice") == F.col("last_slice")))
        .groupBy("source", "key", "offset", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", F.col("offset") + F.coalesce(F.sum("size").over(by_key), F.lit(0)))
        .where("2 * before + size <= 2 * rest")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
        .withColumnRenamed("source", "cut_source")
    )
    reached = reached.join(cuts, F.col("name").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("name").alias("source"), "last_slice", "last_key"
    )
    return targets.join(reached, same, "left").select("name", "source_size", "target", "epochs", "last_slice", "last_key")


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the source's columns and ``copies``, how often the mix takes the row."""
    cuts = checkpointed(cuts)
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    below = (key_slice() < F.col("last_slice")) | (F.col("key") <= F.col("last_key"))
    fraction = F.when(below, 1).otherwise(0)
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", F.col("epochs") + fraction)


def mix_report(documents: DataFrame, weights: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every row.

    Null texts have no words. Rows without a source form a source of their own.
    Repeated rows share a key and hence their fate.
    """
    sized = checkpointed(
        documents.select("doc_id", "source", word_count().alias("size"), sampling_key(text_quality(), seed).alias("key"))
    )
    mixed = _with_cuts(sized, source_cuts(sized, weights))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(documents: DataFrame, weights: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns."""
    key = sampling_key(text_quality(), seed).alias("key")
    sized = checkpointed(documents.select("source", word_count().alias("size"), key))
    rows = documents.select(F.struct("*").alias("document"), "source", key)
    mixed = _with_cuts(rows, source_cuts(sized, weights)).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_report(documents, cyclic_weights(documents))

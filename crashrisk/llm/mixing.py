"""Mixes sources of documents to target weights by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.workspace import materialize

#: A source is taken at most this many times.
MOST_REPEATS = 3
#: Seeds tried for each source's extra copies.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.when(F.length(text) > 0, F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order (null last) get the weights in turn. Together
    the targets make up all sizes; none passes ``MOST_REPEATS`` times its source,
    and what is above goes to the others by weight. With the sources in order
    of the level at which each is full, the level that the rest reaches is the
    greatest of those found by taking the sources before it as full. The
    windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.pmod(place, F.lit(len(weights)))])
    full = MOST_REPEATS * F.col("source_size").cast("double")
    everything = Window.partitionBy()
    rest = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    open_size = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(rest), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rest), F.lit(0.0))
    levels = weighed.withColumn("level", open_size / open_weight)
    return levels.select("source", "source_size", F.least(full, F.max("level").over(everything) * F.col("weight")).alias("target"))


def _copies(key: Column, seed: Column) -> Column:
    """Times a document is taken: the whole part of its source's rate, and once more by a hash-seeded chance."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    chance = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2**53))
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def source_plan(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``source_targets`` with the ``seed`` that brings each source nearest its target; ``sizes`` has ``id``, ``source``, ``size``."""
    targets = materialize(source_targets(sizes, weights))
    rated = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    sums = [F.sum(F.col("size") * _copies(F.col("id"), F.lit(seed))) for seed in range(SEEDS)]
    taken = rated.groupBy("source", "source_size", "target").agg(F.array(*sums).alias("sums"))
    misses = F.transform("sums", lambda x: F.abs(x - F.col("target")))
    return materialize(taken.select("source", "source_size", "target", (F.array_position(misses, F.array_min(misses)) - 1).cast("int").alias("seed")))


def planned_copies(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    A source's documents are repeated ``target / source_size`` times: each as
    often as the whole part says, and once more with a chance equal to the
    fraction, decided by a hash of its id and a seed. Of ``SEEDS`` seeds, each
    source uses the one that brings it nearest its target. Reruns agree. Rows
    with equal ids are decided alike; null texts have size 0.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    plan = source_plan(sizes, weights).withColumnRenamed("source", "of")
    chosen = sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return chosen.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", _copies(F.col("id"), F.col("seed")).alias("copies"))


def mix_sources(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row repeated as ``planned_copies`` says, columns unchanged; rows with no copy go.

    Only one row per source is joined to the documents, so their texts stay where they are.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    plan = source_plan(materialize(sizes), weights).withColumnRenamed("source", "of")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(plan, F.col(f"row.`{source_col}`").eqNullSafe(F.col("of")))
    copies = _copies(F.col(f"row.`{id_col}`"), F.col("seed"))
    return joined.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1).cast("long"), copies))).select("row.*")

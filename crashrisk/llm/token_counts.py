"""Exact histogram of encoded document lengths, with the totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.llm.tokens import shared_encoder
from crashrisk.workspace import materialize

#: Lengths of one block, whose sums are carried to the shorter blocks.
BLOCK = 4096


def token_lengths(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Column ``length``: the tokens of each row's text; null and empty texts have 0."""
    encode = shared_encoder(docs.sparkSession, vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encode()
        for batch in batches:
            lengths = np.fromiter((len(ids(text)) // 4 if text else 0 for text in batch.column(0).to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(lengths)], ["length"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(rows, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, with what a context limit of that many tokens means.

    ``documents`` have this length; ``shorter_or_equal`` fit into the limit, a
    share of ``quantile``; ``truncated_tokens`` are left of the whole corpus if
    every document is cut at the limit, of ``total_tokens``. Sums run over
    blocks of lengths first, so no task sees more than one block or one row per block.
    """
    counted = materialize(lengths.groupBy("length").agg(F.count("*").alias("documents")))
    counted = counted.withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("length") * F.col("documents")
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens"))
    longer, everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    after = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(longer), F.lit(0)).alias("after_documents"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("after_tokens"),
        F.sum("block_documents").over(everything).alias("total_documents"),
        F.sum("block_tokens").over(everything).alias("total_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("after_documents")
    beyond_tokens = F.coalesce(F.sum(tokens).over(within), F.lit(0)) + F.col("after_tokens")
    sums = counted.join(after, "block").withColumns({"beyond": beyond, "beyond_tokens": beyond_tokens})
    fitting = F.col("total_documents") - F.col("beyond")
    return sums.select(
        "length",
        "documents",
        fitting.alias("shorter_or_equal"),
        (fitting / F.col("total_documents")).alias("quantile"),
        (F.col("total_tokens") - F.col("beyond_tokens") + F.col("beyond") * F.col("length")).alias("truncated_tokens"),
        "total_tokens",
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What context limits of any number of tokens mean: ``limit``, ``fitting`` documents, their share ``quantile``, ``truncated_tokens`` and ``total_tokens``."""
    length, limit = F.col("length"), F.col("limit")
    rows = histogram.select("length", "documents", F.explode(F.array(*map(F.lit, limits)).cast("array<long>")).alias("limit"))
    sums = rows.groupBy("limit").agg(
        F.sum(F.when(length <= limit, F.col("documents")).otherwise(0)).alias("fitting"),
        F.sum("documents").alias("all"),
        F.sum(F.least(length, limit) * F.col("documents")).alias("truncated_tokens"),
        F.sum(length * F.col("documents")).alias("total_tokens"),
    )
    return sums.select("limit", "fitting", (F.col("fitting") / F.col("all")).alias("quantile"), "truncated_tokens", "total_tokens")

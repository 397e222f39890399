"""How far the values of model features move from year to year, to tell when a model needs new training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.schema import FEATURES
from crashrisk.workspace import materialize


def feature_drift(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``year``, ``feature``, ``rows``, ``change`` and ``unseen_share`` of each year but the first.

    ``change`` is the share of rows that would need another value to make the year look like the
    one before; ``unseen_share`` is that of rows whose value no earlier year has. A null value is a
    value too. Rows without a ``year`` are left out. One aggregation reads the rows; the rest works on counts per value.
    """
    values = F.array(*(F.struct(F.lit(i).alias("slot"), F.col(c).cast("string").alias("value")) for i, c in enumerate(features)))
    counts = rows.where("year is not null").select("year", F.inline(values)).groupBy("year", "slot", "value").agg(F.count("*").alias("n"))
    counts = materialize(counts)
    sizes = [tuple(r) for r in counts.where("slot = 0").groupBy("year").agg(F.sum("n")).orderBy("year").collect()]  # one row per year
    schema = "year int, feature string, rows bigint, change double, unseen_share double"
    if len(sizes) < 2:
        return rows.sparkSession.createDataFrame([], schema)
    table = [(year, *(sizes[i - 1] if i else (None, None)), *(sizes[i + 1] if i + 1 < len(sizes) else (None, None)), n) for i, (year, n) in enumerate(sizes)]
    years = rows.sparkSession.createDataFrame(table, "year int, earlier int, earlier_rows bigint, later int, later_rows bigint, rows bigint")

    first = F.min("year").over(Window.partitionBy("slot", "value")) == F.col("year")
    known = counts.withColumn("unseen", F.when(first, F.col("n")).otherwise(0)).join(F.broadcast(years), "year")
    n = F.col("n").cast("decimal(19,0)")  # counts times the other year's rows, so that equal shares differ by exactly 0
    own = F.struct("year", (n * F.col("earlier_rows").cast("decimal(19,0)")).alias("part"), "unseen")
    to_later = F.struct(F.col("later").alias("year"), (-n * F.col("later_rows").cast("decimal(19,0)")).alias("part"), F.lit(0).cast("bigint").alias("unseen"))
    moved = known.select("slot", "value", F.inline(F.array(own, to_later))).where("part is not null")
    moved = moved.groupBy("year", "slot", "value").agg(F.abs(F.sum("part")).cast("double").alias("moved"), F.sum("unseen").alias("unseen"))
    sums = moved.groupBy("year", "slot").agg(F.sum("moved").alias("moved"), F.sum("unseen").alias("unseen")).join(F.broadcast(years), "year")
    change = F.col("moved") / 2 / F.col("rows") / F.col("earlier_rows")
    feature = F.get(F.array(*map(F.lit, features)), F.col("slot"))
    return sums.select("year", feature.alias("feature"), "rows", change.alias("change"), (F.col("unseen") / F.col("rows")).alias("unseen_share"))

"""Category vocabularies and encoding of the 20 model features.

A vocabulary ranks a feature's non-null values from 0 by descending row
count, ties in ascending code-point order (so '10' precedes '2'). It is
learned with one distributed aggregation: the 20 feature columns are
stacked into (slot, value) pairs, counted with a map-side partial aggregate,
sorted by all tasks together and numbered by their places in that order. Only the vocabulary (one row per distinct value)
reaches the driver, where it becomes a stock ``StringIndexerModel`` that
encodes rows inside the JVM. Unseen values and nulls take the extra index
equal to the vocabulary's size.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.schema import FEATURES, INDEX_COLUMNS
from crashrisk.workspace import materialize

UNKNOWN_LABEL = "__unknown"


def stacked_features(prepared: DataFrame, features: list[str] = FEATURES, keys: tuple[str, ...] = ()) -> DataFrame:
    """(slot, value) for every feature of every row, after its ``keys``; numbers as decimal text."""
    pairs = F.array(
        *[F.struct(F.lit(i).alias("slot"), F.col(c).cast("string").alias("value")) for i, c in enumerate(features)]
    )
    return prepared.select(*keys, F.inline(pairs))


def ranked_values(counts: DataFrame, groups: tuple[str, ...] = ("slot",)) -> DataFrame:
    """``counts`` (groups, value, n, ...) with ``idx``: each value's rank in its group, from 0 by falling count, ties by code point.

    All tasks sort together. A value's rank is its place in its sorted
    partition plus the group's values in earlier partitions.
    """
    ordered = counts.orderBy(*groups, F.col("n").desc(), "value")
    ordered = materialize(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    parts = ordered.groupBy(*groups, "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*groups, "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    ranked = ordered.join(parts, [*groups, "part"])
    return ranked.select(*counts.columns, (F.col("place") + F.col("shift")).cast("int").alias("idx"))


def value_counts(prepared: DataFrame, features: list[str] = FEATURES, keys: tuple[str, ...] = ()) -> DataFrame:
    """``n`` rows per slot, value (nulls too) and ``keys``, columns that split the rows."""
    return stacked_features(prepared, features, keys).groupBy(*keys, "slot", "value").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_table(prepared: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per feature and distinct non-null value: feature, slot, value, idx, n."""
    return vocabulary_of(value_counts(prepared, features), features)


def vocabulary_of(counts: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The vocabulary of rows whose ``value_counts`` are given."""
    ranked = ranked_values(counts.where(F.col("value").isNotNull()))
    feature_name = F.element_at(F.array(*[F.lit(c) for c in features]), F.col("slot") + 1)
    return ranked.select(
        feature_name.alias("feature"),
        F.col("slot").cast("int").alias("slot"),
        "value",
        "idx",
        F.col("n").cast("bigint").alias("n"),
    )


def indexer_from_vocabulary(vocabulary: DataFrame, features: list[str] = FEATURES) -> StringIndexerModel:
    """A multi-column ``StringIndexerModel`` for the features, from a vocabulary table.

    The vocabulary is model-sized (distinct values, not rows); it is the only
    data that reaches the driver. Unseen values and nulls index to each
    feature's own vocabulary size. The label lists are handed to the JVM as a
    jagged array: ``from_arrays_of_labels`` would pad them to one length,
    which would move every shorter feature's unknown index.
    """
    rows = vocabulary.select("slot", "idx", "value").collect()
    labels: list[list[str]] = [[] for _ in features]
    for r in sorted(rows, key=lambda r: (r["slot"], r["idx"])):
        labels[r["slot"]].append(r["value"])
    sc = SparkContext._active_spark_context
    gateway, jvm = sc._gateway, sc._jvm
    outer = gateway.new_array(jvm.java.lang.String, len(labels), 0)
    for i, lab in enumerate(labels):
        inner = gateway.new_array(jvm.java.lang.String, len(lab))
        for j, v in enumerate(lab):
            inner[j] = v
        outer[i] = inner
    java_model = jvm.org.apache.spark.ml.feature.StringIndexerModel(outer)
    model = StringIndexerModel(java_model)
    model._resetUid(java_model.uid())
    model._transfer_params_from_java()
    return model.setInputCols(features).setOutputCols([f"{c}_index" for c in features]).setHandleInvalid("keep")


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=INDEX_COLUMNS, outputCol="features", handleInvalid="error")


def with_string_features(df: DataFrame) -> DataFrame:
    """DISTRICT_NUM as decimal text, so rows and scenarios index alike."""
    return df.withColumn("DISTRICT_NUM", F.col("DISTRICT_NUM").cast("string"))


def encode_rows(indexer: StringIndexerModel, df: DataFrame) -> DataFrame:
    """Adds the 20 ``<feature>_index`` columns and ``features`` as array<double>."""
    indexed = indexer.transform(with_string_features(df))
    return indexed.withColumn("features", F.array(*[F.col(c) for c in INDEX_COLUMNS]))


def decode_table(vocabulary: DataFrame) -> DataFrame:
    """feature, idx, value for every index 0..size, '__unknown' at the size."""
    sizes = vocabulary.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("idx"))
    unknown = sizes.select("feature", "idx", F.lit(UNKNOWN_LABEL).alias("value"))
    return vocabulary.select("feature", "idx", "value").unionByName(unknown)


def _vocabulary_sql() -> str:
    from crashrisk.operators.prepare import with_prepared

    stacked = "\n  UNION ALL ".join(
        f"SELECT {i} AS slot, CAST({c} AS VARCHAR) AS value FROM prepared" for i, c in enumerate(FEATURES)
    )
    names = ", ".join(f"'{c}'" for c in FEATURES)
    return with_prepared(
        f"""
, st AS (
  {stacked}
), counted AS (
  SELECT slot, value, count(*) AS n FROM st WHERE value IS NOT NULL GROUP BY slot, value
)
SELECT [{names}][slot + 1] AS feature, slot::INT AS slot, value,
       (row_number() OVER (PARTITION BY slot ORDER BY n DESC, value) - 1)::INT AS idx, n::BIGINT AS n
FROM counted
"""
    )


# Reference SQL (DuckDB dialect) for the vocabulary and its decoding table.
CATEGORY_VOCABULARY_SQL = _vocabulary_sql()
DECODE_CATEGORY_INDICES_SQL = f"""
WITH v AS ({CATEGORY_VOCABULARY_SQL})
SELECT feature, idx, value FROM v
UNION ALL
SELECT feature, count(*)::INT AS idx, '{UNKNOWN_LABEL}' AS value FROM v GROUP BY feature
"""


def index_decoders(indexer: StringIndexerModel, features: list[str] = FEATURES) -> list:
    """One ``IndexToString`` per feature: ``<feature>_index`` back to text in ``<feature>_decoded``.

    Each decoder's labels are the feature's vocabulary plus '__unknown' for
    the extra index, so every index decodes.
    """
    from pyspark.ml.feature import IndexToString

    return [
        IndexToString(inputCol=f"{c}_index", outputCol=f"{c}_decoded", labels=[*labels, UNKNOWN_LABEL])
        for c, labels in zip(features, indexer.labelsArray)
    ]


def decode_rows(indexer: StringIndexerModel, encoded: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Adds ``<feature>_decoded`` text for every ``<feature>_index`` column of ``encoded``."""
    for decoder in index_decoders(indexer, features):
        encoded = decoder.transform(encoded)
    return encoded


def _prepared_records_sql() -> str:
    from crashrisk.operators.prepare import PREPARED_RECORDS_SQL

    return PREPARED_RECORDS_SQL


def _encode_sql(source: str, id_cols: str, value_of) -> str:
    lookups = ",\n    ".join(
        f"coalesce((SELECT idx FROM v WHERE v.slot = {i} AND v.value = {value_of(c)}), "
        f"(SELECT size FROM sizes WHERE sizes.slot = {i}))"
        for i, c in enumerate(FEATURES)
    )
    return f"""
WITH v AS ({CATEGORY_VOCABULARY_SQL}),
sizes AS (SELECT slot, count(*) AS size FROM v GROUP BY slot),
src AS ({source})
SELECT {id_cols}, [
    {lookups}
  ]::DOUBLE[] AS features
FROM src
"""


# Reference SQL (DuckDB dialect) for encoding prepared rows and scenarios with
# the vocabulary of all prepared rows.
ENCODE_TRAINING_SET_SQL = _encode_sql(
    _prepared_records_sql(),
    "CRASH_NUMB, PERS_NUMB, FATALITY_BIN::DOUBLE AS label",
    lambda c: f"CAST(src.{c} AS VARCHAR)",
)
ENCODE_SCENARIOS_SQL = _encode_sql(
    "SELECT * FROM crash_scenarios",
    "SCENARIO_ID",
    lambda c: f"coalesce(src.{c}, 'NA')",
)

"""Training, saving and reusing the fatality model of one input.

The prepared table and the fitted pipeline (vocabularies, assembler, naive
Bayes) are written under the session's checkpoint folder, keyed by a
signature of the input files. Every job that needs the model of an input
reuses what an earlier job saved for the same files; a changed file changes
the key and triggers a fresh preparation and fit. Written tables cut the
lineage, so a lost executor never forces the de-duplication to rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashrisk.ml.features import feature_assembler, indexer_from_vocabulary, value_counts, vocabulary_of, vocabulary_table, with_string_features
from crashrisk.ml.model import fit_naive_bayes, summed_rows
from crashrisk.operators.prepare import distinct_records, prepare_columns, record_key
from crashrisk.operators.sampling import holdout_split
from crashrisk.schema import PERSON_SCHEMA, PREPARED_SCHEMA, RECORD_COLUMNS
from crashrisk.sources.tables import persons_path, read_persons
from crashrisk.workspace import FINISHED, completed_version, input_signature, job_dir, mark_finished, materialize, new_version


def write_prepared(prepared: DataFrame, path: str) -> None:
    prepared.write.parquet(path)


_RECORD_SCHEMA = T.StructType(
    [f for f in PERSON_SCHEMA.fields if f.name in RECORD_COLUMNS] + [T.StructField("record_key", T.LongType(), True)]
)


def record_table(spark: SparkSession, data_dir: str, with_key: bool = False) -> DataFrame:
    """The distinct records of ``data_dir``'s crash table, written once per input and read back.

    De-duplication is the one wide shuffle over the raw export. Writing its
    result once, keyed by a signature of the input files, lets every report,
    search, sample and model of the same input start from it; the written
    table also cuts the lineage, so a lost executor never reruns the shuffle.
    Each record carries ``record_key``, a hash of all its columns. The table
    is written once and never overwritten, since other jobs may be reading it;
    changed input files give a new signature and so a new table.
    """
    src = persons_path(data_dir)
    base = job_dir(spark, "records", input_signature(spark, src))
    path = completed_version(spark, base)
    if path is None:
        path = new_version(base)
        records = distinct_records(read_persons(spark, src))
        records.select("*", record_key(records).alias("record_key")).write.parquet(path)
    table = spark.read.schema(_RECORD_SCHEMA).parquet(path)
    return table if with_key else table.drop("record_key")


_STORED_SCHEMA = T.StructType(
    [
        *PREPARED_SCHEMA.fields,
        T.StructField("record_key", T.LongType(), True),
        T.StructField("raw_CRASH_DATETIME", T.StringType(), True),
    ]
)


def prepared_table(spark: SparkSession, data_dir: str, with_key: bool = False, with_datetime: bool = False) -> DataFrame:
    """The prepared records of ``data_dir``'s crash table, written once per input and read back.

    A narrow projection of ``record_table``: no shuffle. Beside the prepared
    columns it stores each row's ``record_key`` (``with_key``), for unbiased
    sampling, and the raw crash date-time text as ``raw_CRASH_DATETIME``
    (``with_datetime``), for reports on parsed crash times.
    """
    src = persons_path(data_dir)
    base = job_dir(spark, "prepared", input_signature(spark, src))
    path = completed_version(spark, base)
    if path is None:
        path = new_version(base)
        records = record_table(spark, data_dir, with_key=True)
        prepared = records.select(*prepare_columns(), "record_key", F.col("CRASH_DATETIME").alias("raw_CRASH_DATETIME"))
        write_prepared(prepared, path)
    table = spark.read.schema(_STORED_SCHEMA).parquet(path)
    drop = [c for c, keep in (("record_key", with_key), ("raw_CRASH_DATETIME", with_datetime)) if not keep]
    return table.drop(*drop)


def labelled_for_training(df: DataFrame) -> DataFrame:
    return with_string_features(df).withColumn("label", F.col("FATALITY_BIN").cast("double"))


@dataclass
class FatalityModel:
    """A fitted scoring pipeline with the split it was trained on."""

    pipeline: PipelineModel
    split: DataFrame  # prepared rows with is_test
    path: str

    @property
    def training_rows(self) -> DataFrame:
        return self.split.filter(~F.col("is_test"))

    @property
    def test_rows(self) -> DataFrame:
        return self.split.filter(F.col("is_test"))


def fit_pipeline(prepared_split: DataFrame, vocabulary_rows: DataFrame | None = None) -> PipelineModel:
    """Vocabularies from ``vocabulary_rows`` (default: all rows), naive Bayes on training rows."""
    counts = materialize(value_counts(labelled_for_training(prepared_split), keys=("is_test", "label")))
    totals = counts.groupBy("slot", "value").agg(F.sum("n").alias("n"))
    vocab = materialize(vocabulary_of(totals) if vocabulary_rows is None else vocabulary_table(vocabulary_rows))
    nb = fit_naive_bayes(summed_rows(counts.where(~F.col("is_test")), vocab), weight="weight")
    return PipelineModel(stages=[indexer_from_vocabulary(vocab), feature_assembler(), nb])


# Pipelines already loaded or fitted in this process, by model folder: (version, pipeline).
_LOADED: dict[str, tuple[str, PipelineModel]] = {}


def fatality_model(spark: SparkSession, data_dir: str, refit: bool = False) -> FatalityModel:
    """The model of ``data_dir``'s crash table: reused if saved for these files, else fitted and saved.

    A saved model is loaded once per process and kept, so a series of
    scoring jobs over the same input pays for one load.
    """
    base = job_dir(spark, "fatality_model", input_signature(spark, persons_path(data_dir)))
    split = holdout_split(prepared_table(spark, data_dir))
    if not refit:
        if base in _LOADED:
            path, pipeline = _LOADED[base]
            return FatalityModel(pipeline, split, path)
        path = completed_version(spark, base, marker=FINISHED)
        if path is not None:
            _LOADED[base] = (path, PipelineModel.load(path))
            return FatalityModel(_LOADED[base][1], split, path)
    pipeline = fit_pipeline(split)
    path = new_version(base)
    pipeline.write().save(path)
    mark_finished(spark, path)
    _LOADED[base] = (path, pipeline)
    return FatalityModel(pipeline, split, path)

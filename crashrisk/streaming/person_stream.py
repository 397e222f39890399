"""Structured Streaming jobs over the person export as it arrives.

The export lands as Parquet files in a folder. Each job reads that folder as
a file stream with a declared schema, keeps its progress and state in a
checkpoint folder on shared storage, and can be stopped and restarted at any
point: the file source's log and the state store make every file count
exactly once, and the sinks are either the exactly-once file sink or a
complete table written to a new folder per batch (read back with
``read_aggregate``).

De-duplication is streaming ``dropDuplicates`` over every record column, so
a copy that arrives months later is still recognised. There is deliberately
no watermark on it: a watermark would forget old records and let late copies
through. The state therefore grows with the number of distinct records; it
is partitioned over ``spark.sql.shuffle.partitions`` state-store shards, and
the jobs switch the session to the RocksDB state-store provider (unless it
names another), which keeps state on local disk with incremental changelog
checkpoints, so it is bounded by cluster disk rather than executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashrisk.functions.labels import fatality_label
from crashrisk.functions.timestamps import crash_timestamp, crash_timestamp_sql, delay_micros
from crashrisk.operators.prepare import drop_unused_columns
from crashrisk.schema import MISSING, PERSON_SCHEMA
from crashrisk.workspace import is_folder

LATE_AFTER_DAYS = 30
_DAY_MICROS = 86_400 * 1_000_000


def person_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The person files of ``folder`` as a stream, oldest file first."""
    reader = spark.readStream.schema(PERSON_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stored_person_stream(spark: SparkSession, table: str) -> DataFrame:
    """The files of a stored table as a stream, whether ``table`` is a folder of part files or one file."""
    if is_folder(spark, table):
        return person_stream(spark, table)
    folder, _, name = table.rpartition("/")
    return person_stream(spark, folder, name)


def distinct_record_stream(stream: DataFrame) -> DataFrame:
    """Records never seen before in the stream, unused export columns removed."""
    return drop_unused_columns(stream).dropDuplicates()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed incrementally)
    unless the session already names a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _run(writer, run_until_idle: bool):
    q = (writer.trigger(availableNow=True) if run_until_idle else writer).start()
    if run_until_idle:
        q.awaitTermination()
    return q


def ingest_person_stream(
    stream: DataFrame, curated_dir: str, checkpoint_dir: str, run_until_idle: bool = True
):
    """Append each new distinct record to the curated Parquet table at ``curated_dir``.

    The file sink commits each micro-batch atomically in its metadata log, so
    a restart after a failure neither loses nor repeats records.
    """
    use_disk_backed_state(stream.sparkSession)
    writer = (
        distinct_record_stream(stream)
        .writeStream.format("parquet")
        .option("path", curated_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _run(writer, run_until_idle)


def _versioned_batches(out_dir: str):
    """foreachBatch writer: each batch's complete table goes to a new folder.

    Folders are named by zero-padded batch id, so the newest finished one is
    the current table; a batch replayed after a restart writes another copy
    of the same table. Superseded folders written by this run are removed;
    nothing else ever is.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(path)
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for old in written:
            jpath = jvm.org.apache.hadoop.fs.Path(old)
            jpath.getFileSystem(conf).delete(jpath, True)
        written[:] = [path]

    return write


def read_aggregate(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table kept by ``run_aggregate`` in ``out_dir``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(conf)
    done = sorted(
        st.getPath().toString()
        for st in fs.listStatus(root)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    if not done:
        raise FileNotFoundError(f"no finished table under {out_dir}")
    return spark.read.parquet(done[-1])


def locality_fatal_counts(stream: DataFrame) -> DataFrame:
    """Running records, fatal records and fatal share per locality of distinct records."""
    records = distinct_record_stream(stream)
    return (
        records.select(
            F.coalesce(F.col("LCLTY_NAME"), F.lit(MISSING)).alias("LCLTY_NAME"),
            fatality_label("NUMB_FATAL_INJR").alias("FATALITY_BIN"),
        )
        .groupBy("LCLTY_NAME")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("FATALITY_BIN").cast("bigint").alias("fatal_records"),
        )
        .withColumn("fatal_share", F.col("fatal_records") / F.col("records"))
    )


def weekly_timely_counts(stream: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Running weekly per-locality counts of distinct records reported in time.

    A row is late when it arrived more than ``late_after_days`` after its
    parsed crash time (both read as UTC wall-clock times); late rows and rows
    without a crash time are dropped before de-duplication. The rule depends
    only on the row, so the result does not depend on batching or order.
    """
    with_ts = stream.withColumn("_crash_ts", crash_timestamp("CRASH_DATETIME"))
    delay = delay_micros(F.col("RPT_RECEIVED_TS"), F.col("_crash_ts"))
    timely = with_ts.where(F.col("_crash_ts").isNotNull() & (delay <= late_after_days * _DAY_MICROS))
    records = distinct_record_stream(timely)
    return (
        records.select(
            F.date_trunc("week", F.col("_crash_ts")).cast("date").alias("week"),
            F.coalesce(F.col("LCLTY_NAME"), F.lit(MISSING)).alias("LCLTY_NAME"),
            fatality_label("NUMB_FATAL_INJR").alias("FATALITY_BIN"),
        )
        .groupBy("week", "LCLTY_NAME")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("FATALITY_BIN").cast("bigint").alias("fatal_records"))
    )


def run_aggregate(aggregated: DataFrame, out_dir: str, checkpoint_dir: str, run_until_idle: bool = True):
    """Keep the complete running aggregate in ``out_dir``, state in ``checkpoint_dir``."""
    use_disk_backed_state(aggregated.sparkSession)
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_versioned_batches(out_dir))
    )
    return _run(writer, run_until_idle)


# Reference SQL (DuckDB dialect) for the final tables of the streams above.
DISTINCT_RECORDS_SQL = (
    "SELECT DISTINCT * EXCLUDE (CRASH_STATUS, X, Y, AADT, STREETNAME, POLC_AGNCY_TYPE_DESCR, CRASH_RPT_IDS, RMV_DOC_IDS) "
    "FROM crash_persons"
)
LOCALITY_FATAL_COUNTS_SQL = f"""
SELECT coalesce(LCLTY_NAME, 'NA') AS LCLTY_NAME, count(*) AS records,
       sum(CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END)::BIGINT AS fatal_records,
       sum(CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END) / count(*) AS fatal_share
FROM ({DISTINCT_RECORDS_SQL}) GROUP BY 1
"""
WEEKLY_TIMELY_COUNTS_SQL = f"""
WITH t AS (SELECT *, {crash_timestamp_sql('CRASH_DATETIME')} AS crash_ts FROM crash_persons),
timely AS (
  SELECT DISTINCT * EXCLUDE (CRASH_STATUS, X, Y, AADT, STREETNAME, POLC_AGNCY_TYPE_DESCR, CRASH_RPT_IDS, RMV_DOC_IDS)
  FROM t
  WHERE crash_ts IS NOT NULL AND epoch_us(RPT_RECEIVED_TS) - epoch_us(crash_ts) <= {LATE_AFTER_DAYS} * 86400000000
)
SELECT date_trunc('week', crash_ts)::DATE AS week, coalesce(LCLTY_NAME, 'NA') AS LCLTY_NAME, count(*) AS records,
       sum(CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END)::BIGINT AS fatal_records
FROM timely GROUP BY 1, 2
"""

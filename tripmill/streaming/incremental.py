"""Incremental jobs over monthly files arriving in the raw zone.

Every job reads the raw folder with Structured Streaming's file source under an
explicit schema, so each file is picked up once: the source records the files
it has seen in the checkpoint, and a file replaced later under the same name is
not read again. Jobs run with ``trigger(availableNow=True)``: they process every
file present when they start, in bounded micro-batches, and then stop, so they
can be scheduled like batch jobs and restarted at any point. A restart resumes
from the checkpoint without losing or repeating a file.

Outputs:

- ``clean_incremental`` appends cleaned rows through the file sink, whose
  commit log makes each micro-batch's files visible exactly once.
- ``clean_across_schemas`` does the same for files whose schemas differ.
- ``clean_unseen`` adds only trips that its table doesn't hold yet.
- ``stream_daily_volume`` and ``stream_violation_counts`` keep a running
  aggregate in the state store (no watermark, so late rows always update their
  own group) and replace a small result table after every micro-batch.
- ``stream_late_rows_by_file`` appends one row per file to a report; a
  micro-batch always holds whole files, and each batch's rows are written to a
  folder named by the batch id, so a batch replayed after a failure rewrites
  its own rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill import schema as S
from tripmill.operators import analytics as A
from tripmill.operators import clean as C
from tripmill.operators import quality as Q
from tripmill.plans import maintain as M
from tripmill.plans import write as W
from tripmill.sources import raw as R

# Bytes of files in a micro-batch: bounds the work of each batch when much arrives. Every batch has
# a cost of its own, so many small files share one.
BATCH_BYTES = 1 << 30


def raw_stream(spark: SparkSession, src: str, schema: T.StructType = S.RAW_SCHEMA,
               batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """The Parquet files landing under ``src``, oldest first, as a stream. Without
    ``batch_bytes`` all files that a run finds are one batch."""
    return _file_source(spark, batch_bytes).schema(schema).parquet(src)


def _file_source(spark: SparkSession, batch_bytes: int | None):
    stream = spark.readStream.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else spark.readStream
    return (stream
            .option("maxFileAge", "36500d")  # a file may land long after it was written
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet"))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _clean_columns(schema: T.StructType) -> list[str]:
    return [*schema.fieldNames(), S.DURATION, *S.PARTITION_KEYS]


def clean_incremental(spark: SparkSession, src: str, dst: str, checkpoint: str,
                      schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Clean every raw file not yet processed and append it to ``dst``.

    ``dst`` is partitioned by pickup year and month and holds the same columns
    as the batch cleaning job. Returns ``dst`` read back.
    """
    clean = C.clean_rows(raw_stream(spark, src, schema)).select(*_clean_columns(schema))
    _run(clean.writeStream.format("parquet").outputMode("append")
         .partitionBy(*S.PARTITION_KEYS)
         .option("checkpointLocation", checkpoint)
         .option("compression", "snappy")
         .option("path", dst))
    return spark.read.parquet(dst)


def clean_across_schemas(spark: SparkSession, src: str, dst: str, checkpoint: str,
                         schema: T.StructType = S.MERGED_SCHEMA) -> DataFrame:
    """Clean every raw file not yet processed, whatever columns and types it stores.

    The stream carries file paths only. Each micro-batch opens its files by their
    own schema, aligns them to ``schema`` (absent columns are NULL, others are left out)
    and writes its own folder, which a replay after a failure replaces. ``dst`` is
    partitioned by batch, pickup year and month. Returns its rows without the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        clean = C.clean_rows(R.read_files(batch.sparkSession, paths, schema)).select(*_clean_columns(schema))
        clean.write.mode("overwrite").partitionBy(*S.PARTITION_KEYS).parquet(f"{dst}/batch_id={batch_id}")

    files = _file_source(spark, BATCH_BYTES).format("binaryFile") \
        .schema("path string, modificationTime timestamp, length long, content binary").load(src)
    _run(files.where("length > 0").select("path").writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    stored = T.StructType([*schema.fields, T.StructField(S.DURATION, T.DoubleType())]
                          + [T.StructField(k, T.IntegerType()) for k in S.PARTITION_KEYS])
    return spark.read.schema(stored).parquet(dst).select(*_clean_columns(schema))


def clean_unseen(spark: SparkSession, src: str, table: str, path: str, checkpoint: str,
                 schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Clean every raw file not yet processed and add the trips that ``table`` lacks.

    Senders repeat records in later files; each counts once, with the file that brought it
    first. The table is created below ``path`` by the first run. All files that a run finds are
    compared with the table at once, since each comparison reads it anew. Returns it read back."""
    if not spark.catalog.tableExists(table):
        database, name = table.split(".")
        empty = C.clean_rows(spark.createDataFrame([], schema)).select(*_clean_columns(schema))
        W.replace_table(spark, empty, database, name, path, S.PARTITION_KEYS)
    _run(raw_stream(spark, src, schema, batch_bytes=None).writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, _: M.add_unseen_trips(batch.sparkSession, table, batch)))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _replace_each_batch(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)
    return write


def stream_daily_volume(spark: SparkSession, src: str, result: str, checkpoint: str,
                        schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Running trips per pickup date over the clean rows of every arrived file."""
    counts = A.daily_trip_volume(C.clean_rows(raw_stream(spark, src, schema)))
    _run(counts.writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_each_batch(result)))
    return spark.read.parquet(result).select("pickup_date", "trip_count")


def stream_violation_counts(spark: SparkSession, src: str, result: str, checkpoint: str,
                            schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Running counts of the four impossible raw values over every arrived file."""
    counts = Q.violation_counts(raw_stream(spark, src, schema))
    _run(counts.writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_each_batch(result)))
    return spark.read.parquet(result).select(*Q.VIOLATION_NAMES)


def stream_late_rows_by_file(spark: SparkSession, src: str, report: str, checkpoint: str,
                             schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """One report row per arrived file: pickups before, inside and after its
    month, and missing ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (Q.late_rows_by_file(batch).write.mode("overwrite")
         .parquet(f"{report}/batch_id={batch_id}"))

    _run(raw_stream(spark, src, schema).writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    cols = ["source_file", "source_month", "n_before", "n_inside", "n_after", "n_missing"]
    return spark.read.parquet(report).select(*cols)

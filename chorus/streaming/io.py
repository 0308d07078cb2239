"""Stream sources and idempotent sinks."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chorus.sources import store
from chorus.sources.tables import _exists, read_path

BUCKET = "bucket"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one named file) as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def key_bucket(keys: Sequence[str], buckets: int):
    """Stable hash bucket of a key, the partition column of keyed sinks."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert(batch: DataFrame, path: str, keys: Sequence[str], buckets: int = 64) -> None:
    """Replace the rows of ``batch``'s keys in the keyed table at ``path``.

    The table is partitioned by a hash bucket of the key; only the buckets
    the batch touches are read, merged and rewritten (dynamic partition
    overwrite), so a replayed batch rewrites the same rows.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(BUCKET, key_bucket(keys, buckets))
    if not _exists(spark, path):
        store.write_table(rows, path, [BUCKET], overwrite="dynamic")
        return
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    if not touched:
        return
    current = spark.read.schema(rows.schema).parquet(path).filter(F.col(BUCKET).isin(touched))
    replaced = rows.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    kept = current.join(replaced, same, "left_anti")
    merged = kept.unionByName(rows.select(*current.columns)).checkpoint(eager=True)
    store.write_table(merged, path, [BUCKET], overwrite="dynamic")


BATCH = "batchId"


def append_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch of changed rows to a changelog table.

    Each batch writes only its own partition (``batchId``), with dynamic
    partition overwrite, so a replayed batch replaces its own rows and a
    write never touches earlier batches.
    """
    store.write_table(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path,
                      [BATCH], overwrite="dynamic")


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current row of every key: its row from the latest batch.

    An update-mode aggregation emits the whole new value of a key whenever
    the key changes, so the latest emission is the current value. The choice
    is an aggregate, combined map-side before the shuffle. Without any emission
    the result is empty, with the columns of ``schema``.
    """
    from chorus.functions.aggregates import greatest_row

    log = read_path(spark, path, StructType([*schema.fields, StructField(BATCH, LongType())]))
    columns = [c for c in log.columns if c != BATCH]
    return greatest_row(log, list(keys), [BATCH], columns + [BATCH]).select(*columns)


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A keyed sink table without its bucket column; empty before the first row."""
    return read_path(spark, path, schema).select(*schema.names)


def run_available(query_writer, checkpoint: str):
    """Start a writer with an available-now trigger and wait for it to finish."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q

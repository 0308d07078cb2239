"""Parquet stores partitioned by month and station bucket, with keyed merges.

A store is a folder of Parquet files partitioned by ``month`` (``yyyy-MM``
of the row's UTC timestamp) and, below it, by ``bucket`` (a hash of the
station). Such a (month, bucket) pair is a part of the store. A merge rewrites
only the parts it touches with Spark's dynamic partition overwrite; others
keep their files, so a correction costs a share of one month's stations.

Rows are range-partitioned by (part, stationId, timestamp) before the
write, so a large part is spread over many tasks and each file holds a
sorted run of one station's rows, which keeps later scans' min/max
statistics selective.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from chorus.sources.tables import _exists

MONTH = "month"
BUCKET = "bucket"
#: Buckets of a month. Stores keep the number they were written with, so it must not change.
BUCKETS = 16
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# Stored timestamps are written as INT64 microseconds, which carry min/max
# statistics (legacy INT96 values do not), so time filters can skip row
# groups; zstd keeps long text columns small on disk.
PARQUET_SESSION_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
COMPRESSION = "zstd"


def prepare_parquet_writes(spark: SparkSession) -> None:
    """Apply the session settings that store writes rely on."""
    for key, value in PARQUET_SESSION_CONF.items():
        spark.conf.set(key, value)


def month_of(ts_col: str = "timestamp"):
    return F.date_format(F.col(ts_col), "yyyy-MM")


def bucket_of() -> Column:
    """The bucket of a row's station."""
    return F.pmod(F.hash("stationId"), F.lit(BUCKETS)).alias(BUCKET)


def part_of(ts_col: str = "timestamp") -> list[Column]:
    """The month and the bucket that a row belongs to."""
    return [month_of(ts_col).alias(MONTH), bucket_of()]


def parts_of(rows: DataFrame, ts_col: str = "timestamp") -> set[tuple[str | None, int]]:
    """The parts that hold ``rows``: at most :data:`BUCKETS` for each of their months."""
    return {tuple(r) for r in rows.select(*part_of(ts_col)).distinct().collect()}


def in_parts(parts: Iterable[tuple[str | None, int]]) -> Column:
    """Whether a row of a store lies in one of ``parts``; Spark prunes the folders by it."""
    buckets, months = defaultdict(set), defaultdict(list)
    for month, bucket in parts:
        buckets[month].add(bucket)
    for month, own in buckets.items():
        months[frozenset(own)].append(month)
    within = F.lit(False)
    for own, named in months.items():
        held = F.col(MONTH).isin([m for m in named if m])
        if None in named:
            held = held | F.col(MONTH).isNull()
        within = within | (held & F.col(BUCKET).isin(sorted(own)))
    return within


def store_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def store_complete(spark: SparkSession, path: str) -> bool:
    """Whether the first write of the store finished; a failed one leaves no marker."""
    return _exists(spark, f"{path}/_SUCCESS")


def read_store(spark: SparkSession, path: str, schema, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a store, its month and bucket columns included; empty when absent."""
    full = StructType(schema.fields + [f for f in (StructField(MONTH, StringType()), StructField(BUCKET, IntegerType()))
                                       if f.name not in schema.fieldNames()])
    if not store_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df.select(*columns) if columns else df


def write_parts(df: DataFrame, path: str, ts_col: str = "timestamp",
                 order: Sequence[str] = ("stationId", "timestamp"),
                 overwrite: str = "dynamic",
                 complete: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write rows into their parts of the store at ``path``.

    ``overwrite='dynamic'`` replaces exactly the parts present in ``df``;
    ``'static'`` replaces the whole store (used only for a fresh store).
    ``complete`` adds columns to the sorted rows that need not travel with them;
    it must keep the rows and their order.
    """
    prepare_parquet_writes(df.sparkSession)
    month, bucket = part_of(ts_col)
    # Named as Spark names the folder of a null, so that it need not sort the rows again for one.
    out = df.withColumns({MONTH: F.coalesce(month, F.lit(NULL_FOLDER)), BUCKET: bucket})
    out = out.repartitionByRange(MONTH, BUCKET, *order).sortWithinPartitions(MONTH, BUCKET, *order)
    if complete:
        # The optimizer drops a sort below a join, unless a column it needs depends on the place of the rows.
        out = complete(out.withColumn("_place", F.monotonically_increasing_id())).where("_place >= 0").drop("_place")
    (out.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .option("compression", COMPRESSION).partitionBy(MONTH, BUCKET).parquet(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                overwrite: str = "dynamic") -> None:
    """Write a small table, optionally replacing only the partitions present."""
    prepare_parquet_writes(df.sparkSession)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite) \
        .option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def clear_parts(spark: SparkSession, path: str, schema, parts: Iterable[tuple[str, int]]) -> None:
    """Replace the listed parts of the store with no rows.

    A merge can move every row of a part to others (a correction with a later
    timestamp); dynamic overwrite only replaces parts that receive rows, so such
    a part is overwritten here with Spark's static partition overwrite, through a
    temporary external table over the store. Dropping an external table leaves
    its files in place.
    """
    parts = sorted(parts)
    if not parts:
        return
    prepare_parquet_writes(spark)
    fields = [f for f in schema.fields if f.name not in (MONTH, BUCKET)]
    name = f"chorus_store_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}, `{MONTH}` STRING, `{BUCKET}` INT) USING parquet "
              f"PARTITIONED BY (`{MONTH}`, `{BUCKET}`) LOCATION '{location}'")
    try:
        for month, bucket in parts:
            part = f"PARTITION (`{MONTH}` = '{month}', `{BUCKET}` = {bucket})"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part}")
            spark.sql(f"INSERT OVERWRITE TABLE {name} {part} SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Scans of stored tables with their declared schemas.

``read_table`` reads ``<base>/<name>.parquet`` (a file or a folder of part
files) with the dataset's declared schema, so column pruning and filter
pushdown reach the Parquet scan and columns missing from old files read as
null. A missing path yields a typed empty DataFrame: no history yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_path(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; empty when the path is absent."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named datasets from ``base_dir``."""
    return read_path(spark, table_path(base_dir, name), schemas.TABLES[name])

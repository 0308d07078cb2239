"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import chorus
from chorus.session import work_path

#: Rows that one Arrow batch brings to a Python worker. Texts can be long, so
#: this is far below Spark's default of 10,000.
ARROW_ROWS = 1000

#: Rows of ids and hashes that may be broadcast, some 100 MB in memory.
BROADCAST_ROWS = 1_000_000


_shipped: set[str] = set()


def python_workers(spark: SparkSession) -> None:
    """Send this package to the executors, once, and bound the rows of their Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(chorus.__file__).parent
        context.addPyFile(shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='chorus-package-')}/chorus", "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, and nothing
    upstream of the table is computed twice. The folders may be deleted when
    the results that read them have been written.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, weight: str = "1") -> DataFrame:
    """Ask for a broadcast of a stored table of ids and hashes if it is small.

    The rows are counted, each with its ``weight`` (an SQL expression, for rows
    that hold arrays). A larger table is returned as it is, and the join then
    shuffles both sides.
    """
    size = table.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_ROWS else table

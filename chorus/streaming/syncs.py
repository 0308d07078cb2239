"""Restartable streaming syncs and the response quarantine.

The detection and sensor merges run as ``foreachBatch`` sinks over the
landed-page stream. Before the first micro-batch the store is seeded and
each station's high-water mark is frozen into the checkpoint folder, so
every batch (and every restart) filters against the marks the store had
when the stream began. Merged rows keep their landing lineage, which makes
the per-batch merge associative: any split of the pages into micro-batches
ends in the same store as the batch sync over all of them. Rejected bodies
go to a quarantine partition named by the batch id, so a replayed batch
rewrites its own partition instead of adding duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators import incremental
from chorus.plans import sync
from chorus.session import checkpoint_root
from chorus.sources import landed, store
from chorus.sources.tables import _exists
from chorus.streaming.io import file_stream, run_available

QUARANTINE_COLUMNS = ["source", "stationId", "fetchedAt", "request", "status", "message"]


def _frozen_marks(spark: SparkSession, path: str, stored: DataFrame) -> DataFrame:
    """Station marks saved at the first start and reused on every restart."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        marks = incremental.station_marks(stored).select("stationId", "latest")
        store.write_table(marks, path, overwrite="static")
    return spark.read.parquet(path)


def _seed(spark: SparkSession, path: str, seed: DataFrame, merge) -> None:
    """Create the store from the stored history, deduplicated, once."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        empty = seed.limit(0)
        store.write_parts(merge(seed, empty), path, overwrite="static")


def _quarantine(batch: DataFrame, source: str, path: str, batch_id: int) -> None:
    bad = landed.parse_landed(batch).filter(F.col("status") != landed.OK).select(
        F.lit(source).alias("source"), "stationId", "fetchedAt", "request", "status", "message",
        F.lit(batch_id).alias("batchId"))
    store.write_table(bad, path, ["batchId"], overwrite="dynamic")


def detection_stream_sync(spark: SparkSession, pages_path: str, seed: DataFrame,
                          responses: DataFrame, store_path: str, quarantine_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed detection pages into the store as they arrive."""
    checkpoint_root(spark)
    marks = _frozen_marks(spark, f"{checkpoint}/marks", seed)
    if not store.store_complete(spark, store_path):
        sync.create_detection_store(store_path, seed)
    overview = landed.station_overview(responses)
    bounds = incremental.earliest_bounds(overview).checkpoint(eager=True)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        _quarantine(batch, "detection_pages", quarantine_path, batch_id)
        nodes = landed.detection_nodes(batch)
        new = incremental.nodes_after(nodes, marks, bounds).checkpoint(eager=True)
        if new.isEmpty():
            return
        sync.update_detection_store(spark, store_path, new, stored_lineage=True)

    stream = file_stream(spark, pages_path, schemas.LANDED, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge_batch), checkpoint)
    return store.read_store(spark, store_path, sync.DETECTION_STORE)


def environment_stream_sync(spark: SparkSession, pages_path: str, seed: DataFrame,
                            store_path: str, quarantine_path: str, checkpoint: str,
                            as_of: str | datetime,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed sensor pages into the store as they arrive."""
    checkpoint_root(spark)
    marks = _frozen_marks(spark, f"{checkpoint}/marks", seed)
    _seed(spark, store_path, seed,
          lambda s, e: sync.merge_environment(s, e.select(
              *schemas.ENVIRONMENT_COLUMNS, F.lit(None).cast("timestamp").alias("fetchedAt"),
              F.lit(None).cast("bigint").alias("position"))))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        _quarantine(batch, "environment_pages", quarantine_path, batch_id)
        new = sync.new_readings(batch, None, as_of, marks).checkpoint(eager=True)
        if new.isEmpty():
            return
        current = store.read_store(spark, store_path, sync.ENVIRONMENT_STORE)
        merged, parts = sync.merge_touched_parts(current, new, ["stationId", "timestamp"],
                                                   sync.merge_environment, stored_lineage=True)
        sync.replace_touched_parts(spark, store_path, sync.ENVIRONMENT_STORE,
                                    merged.checkpoint(eager=True), parts)

    stream = file_stream(spark, pages_path, schemas.LANDED, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge_batch), checkpoint)
    return store.read_store(spark, store_path, sync.ENVIRONMENT_STORE)


def stream_response_quarantine(spark: SparkSession, sources: dict[str, str], out: str,
                               checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Route error and malformed landed responses of every landed stream to a
    quarantine table (a file sink: exactly once across restarts)."""
    checkpoint_root(spark)
    parts = [landed.parse_landed(file_stream(spark, path, schemas.LANDED, max_files_per_trigger))
             .filter(F.col("status") != landed.OK)
             .select(F.lit(name).alias("source"), "stationId", "fetchedAt", "request",
                     "status", "message")
             for name, path in sources.items()]
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    store.prepare_parquet_writes(spark)
    run_available(bad.writeStream.format("parquet").option("path", out)
                  .option("compression", store.COMPRESSION).outputMode("append"), checkpoint)
    return spark.read.parquet(out).select(*QUARANTINE_COLUMNS)

"""Incremental syncs: merge landed responses into the stored tables.

Each sync validates landed rows (rejected rows are recorded with a reason),
flattens the accepted ones, keeps only what is new for each station, merges
by key with a fixed precedence and writes the result:

* detections: key ``id``; a new node beats a stored row; among nodes the
  later ``fetchedAt`` then the later position in the page wins; among
  stored versions, the greatest in the remaining columns.
* environment: key ``(stationId, timestamp)``, the same precedence.
* species metadata and seasonal probabilities: refresh policies.

The merge is an aggregate (``max`` of a struct led by the precedence), so it
is associative: merging landed batches one by one gives the same store as
merging them all at once, which the streaming syncs rely on.

Stores carry two lineage columns, ``landedAt`` and ``landedPosition`` (the
landing instant and page position of the node a row came from, null for
rows of the original history), so a later merge can still rank an earlier
merged node against a new one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from chorus import schemas
from chorus.functions.aggregates import greatest_row
from chorus.functions.timefmt import as_instant, days_before
from chorus.operators import incremental
from chorus.operators.species import latest_species_meta
from chorus.session import checkpoint_root
from chorus.sources import landed, store
from chorus.sources.attributes import SpeciesAttributes, detection_columns

LINEAGE = ["landedAt", "landedPosition"]
_LINEAGE_FIELDS = [StructField("landedAt", TimestampType()), StructField("landedPosition", LongType())]
DETECTION_STORE = StructType(schemas.DETECTIONS.fields + _LINEAGE_FIELDS)
ENVIRONMENT_STORE = StructType(schemas.ENVIRONMENT.fields + _LINEAGE_FIELDS)


@dataclass
class SyncPaths:
    """Where a sync writes: the merged store and its rejects table."""

    store: str
    rejects: str


# ---- validation ---------------------------------------------------------------

def rejected_rows(landed_df: DataFrame, source: str) -> DataFrame:
    """Landed rows that are not accepted, with the reason."""
    parsed = landed.parse_landed(landed_df)
    return parsed.filter(F.col("status") != landed.OK).select(
        F.lit(source).alias("source"), "stationId", "fetchedAt", "request",
        F.col("status").alias("reason"), "message", "body",
        F.to_date("fetchedAt").alias("fetchDate"))


def record_rejects(rejects: DataFrame, path: str) -> None:
    """Add rejects to the table partitioned by source and landing day.

    The days that ``rejects`` touch are rewritten with their earlier rows. A row
    is kept as often as the table or ``rejects`` hold it, whichever is more, so a
    rerun of the same landed rows adds none.
    """
    spark = rejects.sparkSession
    if store.store_complete(spark, path):
        days = [r[0] for r in rejects.select("fetchDate").distinct().collect()]
        if not days:
            return
        on_days = F.col("fetchDate").isin([d for d in days if d]) | F.col("fetchDate").isNull()
        earlier = spark.read.schema(rejects.schema).parquet(path).filter(on_days)
        times = [df.groupBy(*rejects.columns).agg(F.count(F.lit(1)).alias("_times"))
                 for df in (earlier.select(*rejects.columns), rejects)]
        rejects = times[0].unionByName(times[1]).groupBy(*rejects.columns).agg(
            F.max("_times").alias("_times")) \
            .withColumn("_times", F.explode(F.sequence(F.lit(1).cast("bigint"), "_times"))) \
            .drop("_times").checkpoint(eager=True)
        store.write_table(rejects, path, ["source", "fetchDate"], overwrite="dynamic")
    else:
        store.write_table(rejects, path, ["source", "fetchDate"], overwrite="static")


# ---- detections -----------------------------------------------------------------

def _as_store_rows(df: DataFrame, is_new: bool) -> DataFrame:
    cols = [F.col(c) for c in detection_columns(df)]
    if is_new:
        return df.select(*cols, F.col("fetchedAt").alias("landedAt"),
                         F.col("position").alias("landedPosition"))
    return df.select(*cols, *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                              for c, t in (("landedAt", "timestamp"), ("landedPosition", "bigint"))])


def merge_detections(stored: DataFrame, new_nodes: DataFrame,
                     stored_lineage: bool = False) -> DataFrame:
    """One row per id over stored rows and new nodes.

    With ``stored_lineage`` a stored row that itself came from a landed node
    keeps its landing precedence (streaming merges); otherwise every stored
    row ranks below every new node (batch merges). Both sides may have their
    species attributes left out.
    """
    old = _as_store_rows(stored, False).withColumn(
        "_new", F.col("landedAt").isNotNull() if stored_lineage else F.lit(False))
    new = _as_store_rows(new_nodes, True).withColumn("_new", F.lit(True))
    both = old.unionByName(new)
    cols = detection_columns(both) + LINEAGE
    return greatest_row(both, ["id"], ["_new", "landedAt", "landedPosition"],
                        cols + ["_new"]).select(*cols)


def new_detection_nodes(pages: DataFrame, stored: DataFrame, responses: DataFrame,
                        marks: DataFrame | None = None, lateness_seconds: int | None = 0) -> DataFrame:
    """Accepted nodes newer than the station's mark and not before its first
    detection. ``marks`` (stationId, latest) overrides the store's marks."""
    nodes = landed.detection_nodes(pages)
    overview = landed.station_overview(responses)
    if marks is None:
        return incremental.new_detections(nodes, stored, overview, lateness_seconds)
    return incremental.nodes_after(nodes, marks, incremental.earliest_bounds(overview), lateness_seconds)


MARKS_DIR = "_marks"


def _marks_of(rows: DataFrame) -> DataFrame:
    return incremental.station_marks(rows).select("stationId", "latest")


def _load_marks(spark: SparkSession, store_path: str, current: DataFrame) -> DataFrame:
    """The store's per-station marks, kept beside its months (Spark's reader
    skips folders whose name starts with '_'); computed from the store when
    the marks table is missing."""
    path = f"{store_path}/{MARKS_DIR}"
    if store.store_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return _marks_of(current)


def _save_marks(store_path: str, marks: DataFrame, new_rows: DataFrame,
                reads_marks_table: bool) -> None:
    """Advance the marks by the merged rows; one small row per station.

    Merged rows are never older than the mark they passed, so the new mark is
    the greater of the old mark and the newest merged row. When ``marks`` was
    read from the marks table itself, the result is staged in the checkpoint
    folder before that table is replaced.
    """
    updated = marks.unionByName(_marks_of(new_rows)) \
        .groupBy("stationId").agg(F.max("latest").alias("latest"))
    if reads_marks_table:
        updated = updated.checkpoint(eager=True)
    store.write_table(updated, f"{store_path}/{MARKS_DIR}", overwrite="static")


def touched_parts(current: DataFrame, new_rows: DataFrame, key: list[str]) -> set[tuple[str | None, int]]:
    """The parts of the store that a merge rewrites, a short list. Only keys, stations and
    months are read from the store, and nothing at all if the key holds the timestamp."""
    parts = store.parts_of(new_rows)
    if "timestamp" not in key:
        keys = new_rows.select(*key).distinct()
        held = current.join(keys, key, "left_semi").select(store.MONTH, store.BUCKET).distinct()
        parts |= {tuple(r) for r in held.collect()}
    return parts


def merge_touched_parts(current: DataFrame, new_rows: DataFrame, key: list[str], merge,
                        stored_lineage: bool) -> tuple[DataFrame, set[tuple[str | None, int]]]:
    """The merged contents of every part of the store that the new rows touch.

    A part (a month's bucket of stations) is touched when it receives a new row or
    holds a stored row whose key a new row shares. Only the stored rows that share
    a key take part in the by-key merge; the other rows of the touched parts pass
    through unchanged, so the merge shuffles the competing rows, not whole parts.
    The parts are listed first, so whole rows are read from their folders alone.
    Returns the merged rows and the parts.
    """
    parts = touched_parts(current, new_rows, key)
    return merge_into(current.filter(store.in_parts(parts)), new_rows, key, merge, stored_lineage), parts


def merge_into(held: DataFrame, new_rows: DataFrame, key: list[str], merge, stored_lineage: bool) -> DataFrame:
    """The rows that a merge leaves in the touched parts, which hold ``held``."""
    # Spark moves a semi join below the join that leaves species texts out, and then exchanges the texts.
    keys = new_rows.select(*key).distinct().withColumn("_shared", F.lit(True))
    held = held.join(keys, key, "left")
    merged = merge(held.where("_shared"), new_rows, stored_lineage)
    return held.where("_shared is null").select(*merged.columns).unionByName(merged)


def replace_touched_parts(spark: SparkSession, path: str, schema, staged: DataFrame,
                          parts: set[tuple[str | None, int]],
                          complete: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write the merged rows over their parts; a touched part left without rows is cleared."""
    present = store.parts_of(staged)
    store.write_parts(staged, path, complete=complete)
    store.clear_parts(spark, path, schema, parts - present)


def create_detection_store(path: str, history: DataFrame, new_nodes: DataFrame | None = None,
                           stored_lineage: bool = False) -> None:
    """Write the stored history, one row per id, and new nodes as a new store at ``path``."""
    if new_nodes is None:
        new_nodes = history.limit(0).withColumns({"fetchedAt": F.lit(None).cast("timestamp"),
                                                  "position": F.lit(None).cast("bigint")})
    texts = SpeciesAttributes(history, new_nodes)
    merged = merge_detections(texts.leave_out(history), texts.leave_out(new_nodes), stored_lineage)
    store.write_parts(merged, path, overwrite="static", complete=texts.restore)


def update_detection_store(spark: SparkSession, path: str, new_nodes: DataFrame, stored_lineage: bool,
                           with_changes: bool = False) -> DataFrame | None:
    """Merge new nodes into the parts they touch of the store at ``path``.

    Returns the :func:`signed_changes` of the merge if asked for.
    """
    current = store.read_store(spark, path, DETECTION_STORE)
    parts = touched_parts(current, new_nodes, ["id"])
    held = current.filter(store.in_parts(parts))
    texts = SpeciesAttributes(held, new_nodes)
    staged = merge_into(texts.leave_out(held), texts.leave_out(new_nodes), ["id"], merge_detections,
                        stored_lineage).checkpoint(eager=True)
    changes = signed_changes(held, staged, new_nodes.select("id")).checkpoint(eager=True) if with_changes else None
    replace_touched_parts(spark, path, DETECTION_STORE, staged, parts, texts.restore)
    return changes


def signed_changes(before: DataFrame, after: DataFrame, ids: DataFrame) -> DataFrame:
    """What a merge did to the rows of ``ids``: those it found with change -1, those it left with +1."""
    def marked(rows: DataFrame, change: int) -> DataFrame:
        return rows.select("id", "stationId", "timestamp", "speciesId").join(ids, "id", "left_semi") \
            .withColumn("change", F.lit(change))
    return marked(before, -1).unionByName(marked(after, 1)).drop("id")


def sync_detections(spark: SparkSession, paths: SyncPaths, pages: DataFrame,
                    responses: DataFrame, seed: DataFrame | None = None,
                    marks: DataFrame | None = None, stored_lineage: bool = False,
                    lateness_seconds: int | None = 0,
                    on_change: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Merge landed detection pages into the store at ``paths.store``.

    A store that does not exist yet is created from ``seed`` (the stored
    history, deduplicated by id) plus the new nodes. An existing store is
    updated in place: only the parts (a month and bucket of stations) touched by new nodes, or by stored rows
    they replace, are rewritten. ``lateness_seconds`` lets in nodes that much older
    than the station's mark, for pages that land after newer ones were merged.
    With None, nodes of any age are merged, which repairs a store from all its pages;
    set ``stored_lineage`` as well, so that no older page undoes a later one.
    ``on_change`` is called after the write with the :func:`signed_changes` of the
    merge, for summaries that follow the store.
    Returns the store as a DataFrame.
    """
    record_rejects(rejected_rows(pages, "detection_pages"), paths.rejects)
    schema = DETECTION_STORE
    checkpoint_root(spark)
    if not store.store_complete(spark, paths.store):
        base = seed if seed is not None else spark.createDataFrame([], schemas.DETECTIONS)
        base_marks = marks if marks is not None else _marks_of(base)
        new = new_detection_nodes(pages, base, responses, base_marks, lateness_seconds).checkpoint(eager=True)
        create_detection_store(paths.store, base, new, stored_lineage)
        _save_marks(paths.store, base_marks, new, reads_marks_table=False)
        if on_change:
            # Ids that occur once and are not new pass through a merge unchanged.
            ids = base.select("id", F.lit(False).alias("new")).unionByName(new.select("id", F.lit(True).alias("new"))) \
                .groupBy("id").agg(F.count("*").alias("n"), F.max("new").alias("new")).where("new or n > 1").select("id")
            on_change(signed_changes(base, store.read_store(spark, paths.store, schema), ids))
    else:
        current = store.read_store(spark, paths.store, schema)
        store_marks = _load_marks(spark, paths.store, current)
        new = new_detection_nodes(pages, current, responses,
                                  marks if marks is not None else store_marks, lateness_seconds) \
            .checkpoint(eager=True)
        if not new.isEmpty():
            changes = update_detection_store(spark, paths.store, new, stored_lineage, with_changes=bool(on_change))
            _save_marks(paths.store, store_marks, new, reads_marks_table=True)
            if on_change:
                on_change(changes)
    return store.read_store(spark, paths.store, schema)


# ---- environment -------------------------------------------------------------------

def _env_rows(df: DataFrame, is_new: bool) -> DataFrame:
    cols = [F.col(c) for c in schemas.ENVIRONMENT_COLUMNS]
    if is_new:
        return df.select(*cols, F.col("fetchedAt").alias("landedAt"),
                         F.col("position").alias("landedPosition"))
    return df.select(*cols, *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                              for c, t in (("landedAt", "timestamp"), ("landedPosition", "bigint"))])


def merge_environment(stored: DataFrame, new_readings: DataFrame,
                      stored_lineage: bool = False) -> DataFrame:
    """One reading per (stationId, timestamp): new beats stored; among new the
    later landing then later position; then the greatest remaining columns."""
    old = _env_rows(stored, False).withColumn(
        "_new", F.col("landedAt").isNotNull() if stored_lineage else F.lit(False))
    new = _env_rows(new_readings, True).withColumn("_new", F.lit(True))
    cols = schemas.ENVIRONMENT_COLUMNS + LINEAGE
    return greatest_row(old.unionByName(new), ["stationId", "timestamp"],
                        ["_new", "landedAt", "landedPosition"], cols + ["_new"]).select(*cols)


def new_readings(pages: DataFrame, stored: DataFrame | None, as_of: str | datetime,
                 marks: DataFrame | None = None) -> DataFrame:
    """Accepted readings at least one second after the station's mark and not
    after ``as_of``; a station without stored readings takes all of them."""
    nodes = landed.environment_nodes(pages)
    if marks is None:
        marks = incremental.station_marks(stored).select("stationId", "latest")
    joined = nodes.join(marks, "stationId", "left")
    one_second = F.make_dt_interval(secs=F.lit(1))
    keep = F.col("latest").isNull() | (
        (F.col("timestamp") >= F.col("latest") + one_second)
        & (F.col("timestamp") <= as_instant(as_of)))
    return joined.filter(keep).select(*nodes.columns)


def sync_environment(spark: SparkSession, paths: SyncPaths, pages: DataFrame,
                     as_of: str | datetime, seed: DataFrame | None = None,
                     marks: DataFrame | None = None, stored_lineage: bool = False) -> DataFrame:
    """Merge landed sensor pages into the store at ``paths.store`` (see
    :func:`sync_detections` for the store life cycle)."""
    record_rejects(rejected_rows(pages, "environment_pages"), paths.rejects)
    schema = ENVIRONMENT_STORE
    checkpoint_root(spark)
    if not store.store_complete(spark, paths.store):
        base = seed if seed is not None else spark.createDataFrame([], schemas.ENVIRONMENT)
        base_marks = marks if marks is not None else _marks_of(base)
        new = new_readings(pages, base, as_of, base_marks).checkpoint(eager=True)
        store.write_parts(merge_environment(base, new, stored_lineage), paths.store,
                           overwrite="static")
        _save_marks(paths.store, base_marks, new, reads_marks_table=False)
    else:
        current = store.read_store(spark, paths.store, schema)
        store_marks = _load_marks(spark, paths.store, current)
        new = new_readings(pages, current, as_of,
                           marks if marks is not None else store_marks).checkpoint(eager=True)
        if not new.isEmpty():
            merged, parts = merge_touched_parts(current, new, ["stationId", "timestamp"],
                                                  merge_environment, stored_lineage)
            replace_touched_parts(spark, paths.store, schema, merged.checkpoint(eager=True),
                                  parts)
            _save_marks(paths.store, store_marks, new, reads_marks_table=True)
    return store.read_store(spark, paths.store, schema)


# ---- species metadata ---------------------------------------------------------------

def refresh_species_meta(species_meta: DataFrame, detections: DataFrame,
                         responses: DataFrame, top_limit: int = 1000) -> DataFrame:
    """The refreshed global species metadata, one row per speciesId.

    Without gaps (detected ids missing from the metadata, or stored rows
    without an eBird link) the metadata is only deduplicated. Otherwise the
    base is the species of each station's newest all-species top list (the
    stored metadata when there is none), plus lookup replies for detected
    ids the base lacks.
    """
    from chorus.operators.quality import species_meta_gaps

    if species_meta_gaps(detections, species_meta).isEmpty():
        return latest_species_meta(species_meta)
    _, asked = landed.top_list_request()
    newest = landed.latest_accepted(responses, "TopSpecies", asked == top_limit).drop("v")
    base = landed.top_species_nodes(newest).select("speciesId", *schemas.META_FIELDS, "fetchedAt")
    if base.isEmpty():
        base = species_meta.select(*schemas.SPECIES_META_COLUMNS,
                                   F.lit(None).cast("timestamp").alias("fetchedAt"))
    detected = detections.filter(F.col("speciesId").isNotNull()).select("speciesId").distinct()
    lookups = landed.species_nodes(responses) \
        .join(detected, "speciesId", "left_semi") \
        .join(base.select("speciesId"), "speciesId", "left_anti") \
        .select("speciesId", *schemas.META_FIELDS, "fetchedAt")
    both = base.withColumn("_base", F.lit(True)).unionByName(lookups.withColumn("_base", F.lit(False)))
    return greatest_row(both, ["speciesId"], ["_base", "fetchedAt"],
                        schemas.SPECIES_META_COLUMNS + ["_base", "fetchedAt"]) \
        .select(*schemas.SPECIES_META_COLUMNS)


def sync_species_meta(spark: SparkSession, path: str, species_meta: DataFrame,
                      detections: DataFrame, responses: DataFrame) -> DataFrame:
    """Write the refreshed metadata to ``path``; an empty result never replaces
    a non-empty table."""
    checkpoint_root(spark)
    refreshed = refresh_species_meta(species_meta, detections, responses).checkpoint(eager=True)
    if refreshed.isEmpty() and store.store_complete(spark, path):
        return spark.read.schema(schemas.SPECIES_META).parquet(path)
    store.write_table(refreshed.coalesce(1), path, overwrite="static")
    return spark.read.schema(schemas.SPECIES_META).parquet(path)


# ---- seasonal probabilities -------------------------------------------------------

def refresh_probabilities(stored: DataFrame, responses: DataFrame, as_of: str | datetime,
                          max_age_days: int = 7) -> DataFrame:
    """Snapshots after the refresh: fresh ones kept, stale or missing ones
    replaced by the station's newest landed probabilities when non-empty."""
    snap = stored.groupBy("stationId").agg(F.max("fetchedAt").alias("_at"))
    fresh = snap.filter(F.col("_at") > days_before(as_of, max_age_days)).select("stationId")
    latest = landed.latest_accepted(responses, "SpeciesProbabilities").drop("v") \
        .join(fresh, "stationId", "left_anti")
    incoming = landed.probability_nodes(latest).select(*schemas.PROBABILITY_COLUMNS)
    replaced = incoming.select("stationId").distinct()
    kept = stored.join(replaced, "stationId", "left_anti")
    both = kept.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
    return greatest_row(both, ["stationId", "speciesId", "week"], ["_new"],
                        schemas.PROBABILITY_COLUMNS + ["_new"]).select(*schemas.PROBABILITY_COLUMNS)


def sync_probabilities(spark: SparkSession, path: str, seed: DataFrame, responses: DataFrame,
                       as_of: str | datetime) -> DataFrame:
    """Refresh the snapshots at ``path``, a table partitioned by station bucket.

    A table that does not exist yet is created from ``seed``. Of an existing one,
    only the buckets of stations with a new snapshot are rewritten.
    """
    checkpoint_root(spark)
    columns = schemas.PROBABILITY_COLUMNS
    exists = store.store_complete(spark, path)
    stored = spark.read.schema(schemas.SPECIES_PROBABILITIES).parquet(path).select(*columns) if exists else seed
    refreshed = refresh_probabilities(stored, responses, as_of).withColumn(store.BUCKET, store.bucket_of())
    if exists:
        before, after = (df.select("stationId", "fetchedAt").distinct() for df in (stored, refreshed))
        buckets = [r[0] for r in after.exceptAll(before).select(store.bucket_of()).distinct().collect()]
        refreshed = refreshed.where(F.col(store.BUCKET).isin(buckets)).checkpoint(eager=True)
    if not exists or buckets:
        order = [store.BUCKET, "stationId", "speciesId"]
        store.write_table(refreshed.repartitionByRange(*order).sortWithinPartitions(*order), path, [store.BUCKET],
                          overwrite="dynamic" if exists else "static")
    return spark.read.schema(schemas.SPECIES_PROBABILITIES).parquet(path).select(*columns)

"""The daily run: sync every store, then compute every report table.

The syncs write the merged stores; the reports then read those stores (not
the pre-sync inputs), and each report is written as its own Parquet table
under ``report_dir``. The returned DataFrame lists the tables with their
row counts, read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators import (activity, distribution, ecology, environment, incremental, network,
                              quality, species, station)
from chorus.plans import sync
from chorus.sources import landed, store


def report_tables(detections: DataFrame, env: DataFrame, meta: DataFrame,
                  probabilities: DataFrame, responses: DataFrame, decoded: DataFrame, nodes: DataFrame,
                  as_of: str | datetime, cached: list[DataFrame] | None = None
                  ) -> dict[str, DataFrame]:
    """Every report of the dashboard over already-synced tables.

    ``decoded`` are the landed rows of all sources with their status, ``nodes`` the landed detections.

    Aggregates shared by several reports are persisted and appended to
    ``cached``, for the caller to release once the reports are written.
    """
    overview = landed.station_overview(responses)
    zones = overview.select("stationId", "timezone")
    stations = detections.select("stationId").unionByName(probabilities.select("stationId")) \
        .unionByName(responses.select("stationId"))
    # Aggregates that several reports read: at most a few thousand rows per
    # station each, so keeping them cached costs little at any history size.
    top = species.top_species(detections, meta, limit=1000).persist(StorageLevel.MEMORY_AND_DISK)
    tod = activity.time_of_day_counts(detections).persist(StorageLevel.MEMORY_AND_DISK)
    act = environment.environment_activity(env, detections, as_of) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    # Without the bodies, which take long to parse.
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.extend([top, tod, act, decoded])
    return {
        "top_species": top.filter(F.col("rank") <= 100),
        "recent_top_species": species.top_species(detections, meta, as_of, 7, 10),
        "top_species_30d": species.top_species(detections, meta, as_of, 30, 50),
        "new_arrivals": species.new_arrivals(detections, as_of),
        "rarest_species": species.rarest_species(detections, meta),
        "certainty_breakdown": species.certainty_breakdown(top),
        "species_gallery": species.species_gallery(top),
        "seasonal_probability": species.seasonal_probability(probabilities),
        "daily_detection_counts": activity.daily_detection_counts(detections, as_of, 365),
        "time_of_day_counts": tod,
        "daily_detection_trend": activity.daily_detection_trend(detections, as_of, 30),
        "daily_species_richness": activity.daily_species_richness(detections, as_of, 30),
        "hourly_activity": activity.hourly_activity(detections),
        "local_hourly_activity": activity.local_hourly_activity(detections, zones),
        "species_hour_heatmap": activity.species_hour_heatmap(tod),
        "monthly_trend": activity.monthly_trend(detections, as_of, 365),
        "environment_daily": environment.environment_daily(env),
        "environment_activity": act,
        "environment_trend_fit": environment.environment_trend_fit(act),
        "sensor_hourly": environment.sensor_hourly(env),
        "station_summary": station.station_summary(overview, detections),
        "current_conditions": station.current_conditions(overview),
        "value_histogram": distribution.value_histogram(detections, "score", ["stationId"]),
        "station_leaderboard": network.station_leaderboard(detections, as_of),
        "high_water_mark": incremental.high_water_mark(detections, env),
        "species_meta_coverage": quality.species_meta_coverage(detections, meta),
        "species_peak_hour": activity.species_peak_hour(detections, zones),
        "observed_vs_expected_weekly": distribution.observed_vs_expected_weekly(probabilities, detections, as_of),
        "environment_hourly_activity": environment.environment_hourly_activity(env, detections),
        "sensor_gaps": environment.sensor_gaps(env, 1800),
        "sensor_sync_window": incremental.sensor_sync_window(env, as_of),
        "overview_count_drift": station.overview_count_drift(overview, detections),
        "top_species_drift": station.top_species_drift(responses, detections),
        "species_meta_gaps": quality.species_meta_gaps(detections, meta),
        "stale_probability_snapshots": incremental.stale_probability_snapshots(probabilities, stations, as_of),
        "duplicate_detections": quality.duplicate_detections(detections),
        "species_name_conflicts": quality.species_name_conflicts(detections),
        "network_top_species": network.network_top_species(detections),
        "species_station_spread": network.species_station_spread(detections),
        "station_species_first_seen": network.station_species_first_seen(detections),
        "monthly_top_species": network.monthly_top_species(detections, as_of),
        "network_daily_activity": network.network_daily_activity(detections),
        "approx_daily_richness": network.approx_daily_richness(detections),
        "approx_network_richness": network.approx_network_richness(detections),
        "station_health": quality.station_health(detections, env, decoded),
        "landing_health": quality.landing_health(decoded),
        "late_detections": incremental.late_detections(nodes, detections),
        "species_trend_30d": species.species_trend(detections, as_of),
        "detection_gaps": environment.time_gaps(detections, 6 * 3600),
        "detection_bouts": ecology.detection_bouts(detections),
        "seasonal_model": ecology.seasonal_model(detections),
        "species_phenology": ecology.species_phenology(detections),
        "station_diversity": ecology.station_diversity(detections),
    }


def daily_report(spark: SparkSession, inputs: dict[str, DataFrame], work_dir: str,
                 as_of: str | datetime, parallel_writes: int = 4) -> DataFrame:
    """Sync the four stores from ``inputs`` (the stored and landed tables by
    name), write every report under ``work_dir/reports`` and list them.

    The report tables are independent, so up to ``parallel_writes`` of them
    are written at once: Spark runs jobs submitted from several threads of
    one session side by side, which keeps the cluster busy while each small
    report job waits on its own stages.
    """
    # The store keeps its month column, so look-back reports prune month folders.
    det = sync.sync_detections(
        spark, sync.SyncPaths(f"{work_dir}/detections", f"{work_dir}/rejects/detections"),
        inputs["detection_pages"], inputs["api_responses"], seed=inputs["detections"]) \
        .select(*schemas.DETECTION_COLUMNS, store.MONTH)
    env = sync.sync_environment(
        spark, sync.SyncPaths(f"{work_dir}/environment", f"{work_dir}/rejects/environment"),
        inputs["environment_pages"], as_of, seed=inputs["environment"]) \
        .select(*schemas.ENVIRONMENT_COLUMNS)
    meta = sync.sync_species_meta(spark, f"{work_dir}/species_meta", inputs["species_meta"],
                                  det, inputs["api_responses"])
    probs = sync.sync_probabilities(spark, f"{work_dir}/species_probabilities",
                                    inputs["species_probabilities"], inputs["api_responses"], as_of)
    cached: list[DataFrame] = []
    decoded = landed.decode_responses(**{name: inputs[name] for name in (
        "detection_pages", "environment_pages", "api_responses")})
    tables = report_tables(det, env, meta, probs, inputs["api_responses"], decoded,
                           landed.detection_nodes(inputs["detection_pages"]), as_of, cached)
    store.prepare_parquet_writes(spark)

    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        path = f"{work_dir}/reports/{name}"
        store.write_table(df, path, overwrite="static")
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        paths = list(pool.map(write, tables.items()))
    for df in cached:
        df.unpersist()
    listing = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
               for name, path in zip(tables, paths)]
    out = listing[0]
    for part in listing[1:]:
        out = out.unionByName(part)
    return out

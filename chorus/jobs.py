"""Report jobs over a folder of stored and landed tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<table>.parquet`` with their declared schemas and returns the
report as a lazy DataFrame; nothing is collected. Look-backs are measured
from ``as_of``, the reporting instant of the run (a keyword argument).

These are the entry points a scheduler calls for the daily dashboard; the
incremental syncs and streams live in ``chorus.plans`` and
``chorus.streaming``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import (activity, distribution, ecology, environment, geography, incremental, network,
                              occurrences, quality, readings, species, station)
from chorus import schemas
from chorus.plans import report, summaries, sync
from chorus.session import use_utc, work_path
from chorus.sources import landed, store
from chorus.sources.tables import read_table, table_path
from chorus.streaming import rollups, stretches
from chorus.streaming import syncs as stream_syncs

# Reporting instant of the landed snapshot the jobs are run against by default.
DEFAULT_AS_OF = "2027-01-01T00:00:00Z"

AsOf = str | datetime

# The year before that instant, and its quarters.
YEAR_AND_QUARTERS = [(date(2026, 1, 1), date(2026, 12, 31)), (date(2026, 1, 1), date(2026, 3, 31)),
                     (date(2026, 4, 1), date(2026, 6, 30)), (date(2026, 7, 1), date(2026, 9, 30)),
                     (date(2026, 10, 1), date(2026, 12, 31))]


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


# ---- species rankings -------------------------------------------------------

def top_species(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Most detected species per station over all history, with metadata."""
    return species.top_species(_read(spark, base_dir, "detections"),
                               _read(spark, base_dir, "species_meta"), limit=limit)


def recent_top_species(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
                       days: int = 7, limit: int = 10) -> DataFrame:
    """Top species of the last week."""
    return species.top_species(_read(spark, base_dir, "detections"),
                               _read(spark, base_dir, "species_meta"),
                               as_of=as_of, period_days=days, limit=limit)


def top_species_30d(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
                    days: int = 30, limit: int = 50) -> DataFrame:
    """Top species of the last thirty days."""
    return species.top_species(_read(spark, base_dir, "detections"),
                               _read(spark, base_dir, "species_meta"),
                               as_of=as_of, period_days=days, limit=limit)


def new_arrivals(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Species of the last week with no detection in the 23 days before it."""
    return species.new_arrivals(_read(spark, base_dir, "detections"), as_of)


def rarest_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species detected exactly once per station."""
    return species.rarest_species(_read(spark, base_dir, "detections"),
                                  _read(spark, base_dir, "species_meta"))


def certainty_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Certainty counts of the top fifteen species, as labelled rows."""
    return species.certainty_breakdown(top_species(spark, base_dir, limit=15))


def species_gallery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display cards of the top twenty species."""
    return species.species_gallery(top_species(spark, base_dir, limit=20))


def seasonal_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """All weeks of the twenty names with the highest seasonal peak."""
    return species.seasonal_probability(_read(spark, base_dir, "species_probabilities"))


# ---- activity ---------------------------------------------------------------

def daily_detection_counts(spark: SparkSession, base_dir: str,
                           as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Detections per station, date and species over the last year."""
    return activity.daily_detection_counts(_read(spark, base_dir, "detections"), as_of, 365)


def time_of_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per station, species and UTC hour over all history."""
    return activity.time_of_day_counts(_read(spark, base_dir, "detections"))


def daily_detection_trend(spark: SparkSession, base_dir: str,
                          as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Detections per station and date over the last thirty days."""
    return activity.daily_detection_trend(_read(spark, base_dir, "detections"), as_of, 30)


def daily_species_richness(spark: SparkSession, base_dir: str,
                           as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Distinct species per station and date over the last thirty days."""
    return activity.daily_species_richness(_read(spark, base_dir, "detections"), as_of, 30)


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per station and UTC hour of day."""
    return activity.hourly_activity(_read(spark, base_dir, "detections"))


def species_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour counts of each station's fifteen most detected common names."""
    return activity.species_hour_heatmap(time_of_day_counts(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Detections and species per station and month over the last year."""
    return activity.monthly_trend(_read(spark, base_dir, "detections"), as_of, 365)


def _zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed.station_overview(_read(spark, base_dir, "api_responses")) \
        .select("stationId", "timezone")


def local_hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per station and local hour of day."""
    return activity.local_hourly_activity(_read(spark, base_dir, "detections"),
                                          _zones(spark, base_dir))


def species_peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each species' local peak hour and its share of detections."""
    return activity.species_peak_hour(_read(spark, base_dir, "detections"),
                                      _zones(spark, base_dir))


def value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, twenty-bin histogram of positive detection scores."""
    return distribution.value_histogram(_read(spark, base_dir, "detections"), "score",
                                        ["stationId"], 20)


def observed_vs_expected_weekly(spark: SparkSession, base_dir: str,
                                as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Seasonal-model probability beside the detections of that week."""
    return distribution.observed_vs_expected_weekly(
        _read(spark, base_dir, "species_probabilities"),
        _read(spark, base_dir, "detections"), as_of)


# ---- environment ------------------------------------------------------------

def environment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sensor means per station."""
    return environment.environment_daily(_read(spark, base_dir, "environment"))


def environment_activity(spark: SparkSession, base_dir: str,
                         as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Daily sensor means beside detections and species richness."""
    return environment.environment_activity(_read(spark, base_dir, "environment"),
                                            _read(spark, base_dir, "detections"), as_of)


def environment_trend_fit(spark: SparkSession, base_dir: str,
                          as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Trend lines of daily activity against temperature, humidity and pressure."""
    return environment.environment_trend_fit(environment_activity(spark, base_dir, as_of))


def sensor_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean °F and humidity per station."""
    return environment.sensor_hourly(_read(spark, base_dir, "environment"))


def environment_hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sensor means beside the hour's detections and species."""
    return environment.environment_hourly_activity(_read(spark, base_dir, "environment"),
                                                   _read(spark, base_dir, "detections"))


def sensor_gaps(spark: SparkSession, base_dir: str, threshold_seconds: int = 1800) -> DataFrame:
    """Sensor outages longer than the threshold."""
    return environment.sensor_gaps(_read(spark, base_dir, "environment"), threshold_seconds)


def detection_gaps(spark: SparkSession, base_dir: str, threshold_seconds: int = 6 * 3600) -> DataFrame:
    """Station silences: consecutive detections further apart than the threshold."""
    return environment.time_gaps(_read(spark, base_dir, "detections"), threshold_seconds)


# ---- ecology ----------------------------------------------------------------

def detection_bouts(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Singing bouts: detections of a species with no longer pause than the gap."""
    return ecology.detection_bouts(_read(spark, base_dir, "detections"), gap_seconds)


def seasonal_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly species probabilities from each station's own history."""
    return ecology.seasonal_model(_read(spark, base_dir, "detections"))


def species_phenology(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each species arrived, peaked and left, per station and year."""
    return ecology.species_phenology(_read(spark, base_dir, "detections"))


def station_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly diversity figures per station."""
    return ecology.station_diversity(_read(spark, base_dir, "detections"))


# ---- network ----------------------------------------------------------------

def network_top_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most detected species across the network."""
    return network.network_top_species(_read(spark, base_dir, "detections"))


def station_leaderboard(spark: SparkSession, base_dir: str,
                        as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Stations ranked by detections over the last thirty days."""
    return network.station_leaderboard(_read(spark, base_dir, "detections"), as_of)


def species_station_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How widely and how often each species is detected."""
    return network.species_station_spread(_read(spark, base_dir, "detections"))


def station_species_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's first detection of each species."""
    return network.station_species_first_seen(_read(spark, base_dir, "detections"))


def monthly_top_species(spark: SparkSession, base_dir: str,
                        as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Five most detected species per station and month of the last year."""
    return network.monthly_top_species(_read(spark, base_dir, "detections"), as_of)


def network_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations, detections and species per day across the network."""
    return network.network_daily_activity(_read(spark, base_dir, "detections"))


def approx_daily_richness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated species per station and day."""
    return network.approx_daily_richness(_read(spark, base_dir, "detections"))


def approx_network_richness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated species and stations per month."""
    return network.approx_network_richness(_read(spark, base_dir, "detections"))


# ---- data quality -----------------------------------------------------------

def duplicate_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection ids stored more than once."""
    return quality.duplicate_detections(_read(spark, base_dir, "detections"))


def station_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections, sensor readings and rejected responses side by side, per station and day."""
    return quality.station_health(_read(spark, base_dir, "detections"), _read(spark, base_dir, "environment"),
                                  decode_responses(spark, base_dir))


def species_trend_30d(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Detections of the last thirty days against the thirty before, per station and species."""
    return species.species_trend(_read(spark, base_dir, "detections"), as_of)


def species_meta_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species ids whose metadata must be fetched."""
    return quality.species_meta_gaps(_read(spark, base_dir, "detections"),
                                     _read(spark, base_dir, "species_meta"))


def species_meta_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, detected species with metadata and with an eBird link."""
    return quality.species_meta_coverage(_read(spark, base_dir, "detections"),
                                         _read(spark, base_dir, "species_meta"))


def species_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids with several names and names with several ids."""
    return quality.species_name_conflicts(_read(spark, base_dir, "detections"))


# ---- stations and landed responses -------------------------------------------

def _overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed.station_overview(_read(spark, base_dir, "api_responses"))


def station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station totals and first and last detection dates."""
    return station.station_summary(_overview(spark, base_dir),
                                   _read(spark, base_dir, "detections"))


def current_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current weather and sensor lines per station."""
    return station.current_conditions(_overview(spark, base_dir))


def overview_count_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server counts beside local counts per station."""
    return station.overview_count_drift(_overview(spark, base_dir),
                                        _read(spark, base_dir, "detections"))


def top_species_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server top-species counts beside local counts."""
    return station.top_species_drift(_read(spark, base_dir, "api_responses"),
                                     _read(spark, base_dir, "detections"))


def decode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every landed response of the three landed tables."""
    return landed.decode_responses(
        detection_pages=_read(spark, base_dir, "detection_pages"),
        environment_pages=_read(spark, base_dir, "environment_pages"),
        api_responses=_read(spark, base_dir, "api_responses"))


def landing_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses per table, request and day, by status."""
    return quality.landing_health(decode_responses(spark, base_dir))


def flatten_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed detection rows of landed detection pages."""
    return landed.detection_nodes(_read(spark, base_dir, "detection_pages"))


def flatten_environment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of landed sensor pages."""
    return landed.environment_nodes(_read(spark, base_dir, "environment_pages"))


def flatten_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata rows of landed species lookups."""
    return landed.species_nodes(_read(spark, base_dir, "api_responses"))


def flatten_top_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of landed top-species lists."""
    return landed.top_species_nodes(_read(spark, base_dir, "api_responses")).drop("position")


def flatten_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of landed daily-count responses."""
    return landed.daily_count_nodes(_read(spark, base_dir, "api_responses"))


def flatten_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of landed time-of-day responses."""
    return landed.time_of_day_nodes(_read(spark, base_dir, "api_responses"))


def flatten_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form rows of landed seasonal probabilities."""
    return landed.probability_nodes(_read(spark, base_dir, "api_responses"))


def flatten_station_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current overview row per station."""
    return _overview(spark, base_dir).drop("body")


# ---- incremental maintenance --------------------------------------------------

def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stored timestamp and row count per station and store."""
    return incremental.high_water_mark(_read(spark, base_dir, "detections"),
                                       _read(spark, base_dir, "environment"))


def new_detections(spark: SparkSession, base_dir: str, lateness_seconds: int = 0) -> DataFrame:
    """Landed nodes newer than the stored mark."""
    return incremental.new_detections(
        landed.detection_nodes(_read(spark, base_dir, "detection_pages")),
        _read(spark, base_dir, "detections"), _overview(spark, base_dir), lateness_seconds)


def late_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed nodes at or before the stored mark that the store lacks."""
    return incremental.late_detections(
        landed.detection_nodes(_read(spark, base_dir, "detection_pages")),
        _read(spark, base_dir, "detections"))


def sensor_sync_window(spark: SparkSession, base_dir: str,
                       as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Next sensor request window per station."""
    return incremental.sensor_sync_window(_read(spark, base_dir, "environment"), as_of)


def stale_probability_snapshots(spark: SparkSession, base_dir: str,
                                as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Stations whose seasonal snapshot must be refetched."""
    stations = _read(spark, base_dir, "detections").select("stationId") \
        .unionByName(_read(spark, base_dir, "species_probabilities").select("stationId")) \
        .unionByName(_read(spark, base_dir, "api_responses").select("stationId"))
    return incremental.stale_probability_snapshots(
        _read(spark, base_dir, "species_probabilities"), stations, as_of)


# ---- occurrences --------------------------------------------------------------

def occurrence_points(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Map points of the genus with most records."""
    return occurrences.occurrence_points(_read(spark, base_dir, "occurrences"), None, limit)


def occurrence_legend(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Species legend of the map points."""
    return occurrences.occurrence_legend(occurrence_points(spark, base_dir, limit))


def occurrence_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the detections as occurrence records with coordinates and return the table."""
    path = f"{work_path(spark, 'occurrence-export')}/occurrences"
    records = occurrences.detected_occurrences(
        _read(spark, base_dir, "detections"), landed.station_overview(_read(spark, base_dir, "api_responses")))
    store.write_table(records, path, overwrite="static")
    return spark.read.schema(records.schema).parquet(path)


def occurrence_cleaning(spark: SparkSession, base_dir: str, apart_km: float = 1000.0) -> DataFrame:
    """Read and check raw occurrence records; write usable ones and a quarantine of the others, and return both."""
    root = work_path(spark, "occurrence-cleaning")
    checked = occurrences.clean_occurrences(_read(spark, base_dir, "occurrences"), apart_km).checkpoint(eager=True)
    tables = [(f"{root}/records", checked.where("problem is null")), (f"{root}/quarantine", checked.where("problem is not null"))]
    for path, rows in tables:
        store.write_table(rows, path, overwrite="static")
    return spark.read.schema(checked.schema).parquet(*[path for path, _ in tables])


# ---- detections beside weather, sun, neighbours and each other -----------------

def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed.station_overview(_read(spark, base_dir, "api_responses"))


def detection_conditions(spark: SparkSession, base_dir: str, max_age_seconds: int = 600) -> DataFrame:
    """Every detection with the last sensor reading before it, at most ten minutes old."""
    return readings.detection_conditions(_read(spark, base_dir, "detections"), _read(spark, base_dir, "environment"),
                                         max_age_seconds)


def sensor_regular_series(spark: SparkSession, base_dir: str, step_seconds: int = 600,
                          max_gap_seconds: int = 3600) -> DataFrame:
    """Sensor readings on a ten-minute grid, interpolated across gaps of up to an hour."""
    return readings.regular_series(_read(spark, base_dir, "environment"), step_seconds, max_gap_seconds)


def environment_joint_fit(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Daily activity fitted on temperature, humidity and pressure together."""
    return environment.environment_joint_fit(environment_activity(spark, base_dir, as_of))


def dawn_chorus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per station and species by minutes from the local sunrise."""
    return geography.dawn_chorus(_read(spark, base_dir, "detections"), _stations(spark, base_dir))


def neighbour_arrivals(spark: SparkSession, base_dir: str, radius_km: float = 100.0) -> DataFrame:
    """First detections of a year beside those of the stations within 100 km."""
    return geography.neighbour_arrivals(_read(spark, base_dir, "detections"), _stations(spark, base_dir), radius_km)


def species_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species heard within the same quarter of an hour, and how much more often than by chance."""
    return ecology.species_associations(_read(spark, base_dir, "detections"))


def species_list_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each entry of a station's species list rests on, and the recording to check first."""
    return ecology.species_list_audit(_read(spark, base_dir, "detections"), _read(spark, base_dir, "species_probabilities"))


# ---- stores -------------------------------------------------------------------

def store_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored detection history read with its declared schema (columns
    missing from old files read as null)."""
    return _read(spark, base_dir, "detections")


def store_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the detection history as a store of months and station buckets under the
    shared checkpoint folder and return the store as written."""
    path = f"{work_path(spark, 'store-write')}/detections"
    store.write_parts(_read(spark, base_dir, "detections"), path, overwrite="static")
    return store.read_store(spark, path, schemas.DETECTIONS).drop(store.MONTH, store.BUCKET)


def align_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored detections with the flattened landed nodes appended by name."""
    return incremental.align_union(
        _read(spark, base_dir, "detections"),
        landed.detection_nodes(_read(spark, base_dir, "detection_pages")))


# ---- syncs --------------------------------------------------------------------

def _sync_paths(spark: SparkSession, name: str) -> sync.SyncPaths:
    root = work_path(spark, name)
    return sync.SyncPaths(store=f"{root}/store", rejects=f"{root}/rejects")


def detection_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the landed detection pages into a copy of the stored history.

    The merged store is written month-partitioned under the session's shared
    checkpoint folder; rejected pages are recorded beside it.
    """
    paths = _sync_paths(spark, "detection-sync")
    out = sync.sync_detections(spark, paths, _read(spark, base_dir, "detection_pages"),
                               _read(spark, base_dir, "api_responses"),
                               seed=_read(spark, base_dir, "detections"))
    return out.select(*schemas.DETECTION_COLUMNS)


def detection_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all landed detection pages, late nodes and corrections included, into a copy of the stored history."""
    out = sync.sync_detections(spark, _sync_paths(spark, "detection-backfill"),
                               _read(spark, base_dir, "detection_pages"), _read(spark, base_dir, "api_responses"),
                               seed=_read(spark, base_dir, "detections"), stored_lineage=True, lateness_seconds=None)
    return out.select(*schemas.DETECTION_COLUMNS)


def incremental_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily detection counts that follow a sync and a backfill by the rows these change."""
    root = work_path(spark, "daily-counts")
    counts, paths = f"{root}/counts", sync.SyncPaths(store=f"{root}/store", rejects=f"{root}/rejects")
    detections, pages, responses = (_read(spark, base_dir, t) for t in ("detections", "detection_pages", "api_responses"))
    summaries.write_daily_counts(detections, counts)
    for repair in ({}, {"stored_lineage": True, "lateness_seconds": None}):
        sync.sync_detections(spark, paths, pages, responses, seed=detections, **repair,
                             on_change=lambda changes: summaries.update_daily_counts(spark, counts, changes))
    return summaries.read_daily_counts(spark, counts)


def richness_any_period(spark: SparkSession, base_dir: str,
                        periods: Sequence[tuple[date, date]] = YEAR_AND_QUARTERS) -> DataFrame:
    """Species per station in any range of days, from stored daily sketches."""
    path = f"{work_path(spark, 'richness')}/days"
    summaries.write_daily_richness(_read(spark, base_dir, "detections"), path)
    return summaries.richness_of_periods(spark.read.parquet(path), periods)


def detection_species_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the detections as a store and give each species its current names, links and images."""
    path = f"{work_path(spark, 'species-repair')}/detections"
    store.write_parts(_read(spark, base_dir, "detections"), path, overwrite="static")
    return summaries.repair_species(spark, path, _read(spark, base_dir, "species_meta")).select(*schemas.DETECTION_COLUMNS)


def environment_sync(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Merge the landed sensor pages into a copy of the stored readings."""
    paths = _sync_paths(spark, "environment-sync")
    out = sync.sync_environment(spark, paths, _read(spark, base_dir, "environment_pages"),
                                as_of, seed=_read(spark, base_dir, "environment"))
    return out.select(*schemas.ENVIRONMENT_COLUMNS)


def species_meta_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the species metadata from landed top lists and lookups."""
    path = f"{work_path(spark, 'species-meta-sync')}/species_meta"
    return sync.sync_species_meta(spark, path, _read(spark, base_dir, "species_meta"),
                                  _read(spark, base_dir, "detections"),
                                  _read(spark, base_dir, "api_responses"))


def probability_sync(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Replace stale seasonal snapshots with the newest landed probabilities."""
    path = f"{work_path(spark, 'probability-sync')}/species_probabilities"
    return sync.sync_probabilities(spark, path, _read(spark, base_dir, "species_probabilities"),
                                   _read(spark, base_dir, "api_responses"), as_of)


# ---- streams ------------------------------------------------------------------
# Each stream job reads the named table as a file stream, runs until all
# available files are processed, and returns the sink table.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First landed version of every detection id, from streamed pages."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-dedup")
    return rollups.stream_dedup(spark, table_path(base_dir, "detection_pages"), out, ckpt)


def stream_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-day windows of detections and species from streamed detections."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-daily-counts")
    return rollups.stream_daily_counts(spark, table_path(base_dir, "detections"), out, ckpt)


def stream_sensor_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hour windows of sensor means from streamed readings."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-sensor-hourly")
    return rollups.stream_sensor_hourly(spark, table_path(base_dir, "environment"), out, ckpt)


def stream_environment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sensor means maintained from streamed readings."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-environment-daily")
    return rollups.stream_environment_daily(spark, table_path(base_dir, "environment"), out, ckpt)


def stream_top_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running top-ten species ranking per station from streamed detections."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-top-species")
    return rollups.stream_top_species(spark, table_path(base_dir, "detections"), out, ckpt)


def stream_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First detection of each species per station from streamed detections."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-first-seen")
    return rollups.stream_first_seen(spark, table_path(base_dir, "detections"), out, ckpt)


def stream_bouts(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Singing bouts kept current from streamed detections."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-bouts")
    return stretches.stream_bouts(spark, table_path(base_dir, "detections"), out, ckpt, gap_seconds)


def stream_silence_alarm(spark: SparkSession, base_dir: str, threshold_seconds: int = 21600) -> DataFrame:
    """One alarm per silence of six hours or more, from streamed detections."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-silence-alarm")
    return stretches.stream_silence_alarm(spark, table_path(base_dir, "detections"), out, ckpt, threshold_seconds)


def stream_response_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of error and malformed responses from the three landed streams."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream-quarantine")
    sources = {name: table_path(base_dir, name)
               for name in ("detection_pages", "environment_pages", "api_responses")}
    return stream_syncs.stream_response_quarantine(spark, sources, out, ckpt)


def detection_stream_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detection merge run as a restartable stream over the landed pages."""
    use_utc(spark)
    root = work_path(spark, "detection-stream-sync")
    out = stream_syncs.detection_stream_sync(
        spark, table_path(base_dir, "detection_pages"), _read(spark, base_dir, "detections"),
        _read(spark, base_dir, "api_responses"), f"{root}/store", f"{root}/quarantine",
        f"{root}/checkpoint")
    return out.select(*schemas.DETECTION_COLUMNS)


def environment_stream_sync(spark: SparkSession, base_dir: str,
                            as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The sensor merge run as a restartable stream over the landed pages."""
    use_utc(spark)
    root = work_path(spark, "environment-stream-sync")
    out = stream_syncs.environment_stream_sync(
        spark, table_path(base_dir, "environment_pages"), _read(spark, base_dir, "environment"),
        f"{root}/store", f"{root}/quarantine", f"{root}/checkpoint", as_of)
    return out.select(*schemas.ENVIRONMENT_COLUMNS)


def daily_report(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The whole daily run over the tables in ``base_dir``; lists the reports written."""
    inputs = {name: _read(spark, base_dir, name) for name in schemas.TABLES}
    return report.daily_report(spark, inputs, work_path(spark, "daily-report"), as_of)

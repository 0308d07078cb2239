"""Physical plans stay JVM-side, avoid pair-producing joins and push filters to the scan."""

import pytest

from chorus import jobs
from conftest import data_dir

REPORTS = [
    "top_species", "recent_top_species", "top_species_30d", "new_arrivals", "rarest_species",
    "certainty_breakdown", "species_gallery", "seasonal_probability", "daily_detection_counts",
    "time_of_day_counts", "daily_detection_trend", "daily_species_richness", "hourly_activity",
    "species_hour_heatmap", "monthly_trend", "value_histogram", "local_hourly_activity",
    "species_peak_hour", "observed_vs_expected_weekly", "environment_daily",
    "environment_activity", "environment_trend_fit", "sensor_hourly",
    "environment_hourly_activity", "sensor_gaps", "detection_gaps", "decode_responses",
    "landing_health", "flatten_detections", "flatten_environment", "flatten_species",
    "flatten_top_species", "flatten_daily_counts", "flatten_time_of_day",
    "flatten_probabilities", "flatten_station_overview", "station_summary",
    "current_conditions", "overview_count_drift", "top_species_drift", "late_detections",
    "high_water_mark", "new_detections", "sensor_sync_window", "species_meta_gaps",
    "stale_probability_snapshots", "duplicate_detections", "species_meta_coverage",
    "species_name_conflicts", "network_top_species", "station_leaderboard",
    "species_station_spread", "station_species_first_seen", "monthly_top_species",
    "network_daily_activity", "approx_daily_richness", "approx_network_richness",
    "occurrence_points", "occurrence_legend",
]
# Reports whose final numbering runs over a bounded, already aggregated input:
# one row per station, the kept top-k rows, or the plotted points.
GLOBAL_ORDER = {"network_top_species", "station_leaderboard", "occurrence_legend"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    if name not in GLOBAL_ORDER:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_lookback_reaches_the_scan(spark):
    plan = _plan(jobs.recent_top_species(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.hourly_activity(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<stationId:string,timestamp:timestamp>" in plan

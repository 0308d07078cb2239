"""chorus: Spark operators for acoustic bird-detection networks.

Stations report bird detections and environment sensor readings through an
API whose raw responses land as JSON text. The package decodes and flattens
those responses, merges them incrementally into month-partitioned Parquet
stores (in batch or with Structured Streaming), and computes the reports a
station dashboard shows: species rankings, new arrivals, rarities, daily,
hourly and seasonal activity, species richness, sensor rollups and
activity-versus-weather trend lines.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, usable with ``DataFrame.transform``; only ``sources.store``,
``plans`` and ``streaming`` perform I/O.
"""

__version__ = "0.1.0"

"""Vegetable oil price, supply and trade signals on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

- `functions`: column expressions (parsing, rounding, signal labels).
- `operators`: generic operations on keyed time series (resampling, rolling scores, upserts, data quality checks).
- `sources` and `sinks`: readers and writers for landed files and stored tables.
- `plans`: domain datasets and analyses, expressed as DataFrame transformations.
- `refresh` and `streaming`: batch and streaming steps that keep the warehouse up to date.
- `jobs`: entry points that take a SparkSession and a data directory.
"""

from oleometer.settings import Settings

__all__ = ["Settings"]

"""stationflow: ingest, clean, load and analyse daily weather-station summaries on Spark.

The package is a set of DataFrame-in, DataFrame-out operators (``operators``), column
expressions (``functions``), readers and writers (``sources``, ``sinks``), batch jobs
(``plans``) and Structured Streaming jobs (``streaming``). Nothing runs on import.
"""

__version__ = "0.1.0"

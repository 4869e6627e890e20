"""Writers: year-partitioned silver, the raw layer, the station snapshot."""

from stationflow.sinks.parquet import read_year_partitions, write_year_partitions

__all__ = ["read_year_partitions", "write_year_partitions"]

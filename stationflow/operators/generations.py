"""Keep only the latest version of each key.

Reruns of the pipeline rewrite a raw file or a silver station-year with a later
timestamp and leave the older copy in place. These operators select the current copy
with an aggregate plus a semi-join rather than a window. The aggregate reads only the
key and version columns and is combined map-side into one row per key; when that key
table is small enough (checked by counting it), it is broadcast, so the full rows are
never shuffled at all. Above the limit the semi-join shuffles, and adaptive skew
handling splits a key holding a large share of all rows instead of giving it to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.joins import checked_broadcast
from stationflow.schema import STATION_YEAR


# Largest key table (one row per key) broadcast for the semi-join.
DEFAULT_KEY_TABLE_ROWS = 2_000_000
KEY_TABLE_ROWS_CONF = "stationflow.latest.broadcastRows"


def key_table_limit(df: DataFrame) -> int:
    """Row limit for broadcasting a latest-version key table, from the session or the default."""
    value = df.sparkSession.conf.get(KEY_TABLE_ROWS_CONF, None)
    return int(value) if value else DEFAULT_KEY_TABLE_ROWS


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The greatest ``version`` of each key as ``_latest``, with the keys as ``_key0`` and so on."""
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    return df.groupBy(*renamed).agg(F.max(version).alias("_latest"))


def latest_rows(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` equals the greatest ``version`` of their key.

    NULL key parts are a value of their own; rows tied at the greatest version are all
    kept, and repeated rows stay repeated.
    """
    latest = checked_broadcast(latest_versions(df, keys, version), key_table_limit(df))
    cond = [df[k].eqNullSafe(latest[f"_key{i}"]) for i, k in enumerate(keys)]
    cond.append(df[version] == latest["_latest"])
    return df.join(latest, cond, "left_semi")


def current_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw lines of each file's latest landing (ties keep every landing)."""
    return latest_rows(raw_lines, ["file_name"], "landed_at")


def current_silver(silver: DataFrame) -> DataFrame:
    """Silver rows of the latest write of their station-year (STN, WBAN, YEAR)."""
    return latest_rows(silver, list(STATION_YEAR), "CREATED_AT")


def semi_join_on_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL parts a value of their own) appears in ``keys_df``."""
    renamed = [f"_key{i}" for i in range(len(keys))]
    right = keys_df.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)])
    return df.join(right, [df[k].eqNullSafe(right[r]) for k, r in zip(keys, renamed)], "left_semi")

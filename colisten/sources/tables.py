"""Load the library's stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten.sources import flat


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def flat_fields(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The stored text fields of one flat table (``flat_<kind>s``)."""
    k = flat.KINDS[kind]
    return load(spark, root, f"flat_{k.name}").select(*k.fields)


def valid_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Stored playlists fields after the row rules."""
    return flat.clean_playlists(flat_fields(spark, root, "playlists"))


def valid_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Stored tracks fields after the row rules."""
    return flat.clean_tracks(flat_fields(spark, root, "tracks"))


def valid_artists(spark: SparkSession, root: str) -> DataFrame:
    """Stored artists fields after the row rules."""
    return flat.clean_artists(flat_fields(spark, root, "artists"))


def valid_entries(spark: SparkSession, root: str) -> DataFrame:
    """Stored entry fields after the row rules."""
    return flat.clean_entries(flat_fields(spark, root, "entries"))


def valid_entries_of(spark: SparkSession, root: str, track: str) -> DataFrame:
    """The valid entries of one track.

    Only the trimmed field must equal ``track``; that the stored field contains
    it is tested first, because the scan can take over that filter.
    """
    stored = flat_fields(spark, root, "entries").where(F.col("track_uri").contains(track))
    return flat.clean_entries(stored).where(F.col("track_uri") == F.lit(track))

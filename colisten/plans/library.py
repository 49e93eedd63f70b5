"""Jobs on the nested export: flattening, checks and the current playlist table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten.operators import cleaning, exports
from colisten.operators import library as lib
from colisten.session import materialize, remove_materialized, scratch_path
from colisten.sources import flat, sinks, slices
from colisten.sources import tables as tb
from colisten.streaming import store, versions

# The dates on which the library is shown when none are given.
NEW_YEARS = tuple(f"{year}-01-01 00:00:00" for year in range(2012, 2019))

# Header lines of the lenient export, per table.
LENIENT_HEADERS = {
    "playlists": ["pid", "name", "numFollowers"],
    "tracks": ["uri", "name", "duration", "artistUri", "albumUri", "albumName"],
    "artists": ["uri", "name"],
    "entries": ["pid", "trackUri", "pos"],
}


PLAYLIST_TABLE = ("pid bigint, name string, num_followers int, modified_at timestamp_ntz, num_tracks int, "
                  "slice_file string, bucket int")


def slice_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored export rows (``slice_playlists``) in the read form."""
    return slices.slice_rows(tb.load(spark, root, "slice_playlists"))


def read_slices(spark: SparkSession, root: str) -> DataFrame:
    """The stored export rows in the read form of the slice reader."""
    return slice_table(spark, root)


def extract_playlists(spark: SparkSession, root: str) -> DataFrame:
    """One playlists row per export row, empty playlists included."""
    return lib.extract_playlists(slice_table(spark, root))


def extract_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The six track attributes of every track element, unchanged."""
    return lib.extract_tracks(slice_table(spark, root))


def extract_artists(spark: SparkSession, root: str) -> DataFrame:
    """The artist URI and name of every track element, unchanged."""
    return lib.extract_artists(slice_table(spark, root))


def extract_entries(spark: SparkSession, root: str) -> DataFrame:
    """Membership rows with the 0-based array index as position."""
    return lib.extract_entries(slice_table(spark, root))


def fill_track_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Track attributes with defaults for missing optional fields."""
    return lib.fill_track_defaults(lib.extract_tracks(slice_table(spark, root)))


def normalize_library(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    """The four strict (or lenient) tables as ``table_name, f1..f6`` rows."""
    return lib.as_rows(lib.library_tables(slice_table(spark, root), lenient))


def normalize_library_lenient(spark: SparkSession, root: str) -> DataFrame:
    """The four lenient tables as ``table_name, f1..f6`` rows."""
    return normalize_library(spark, root, lenient=True)


def export_order(name: str, df: DataFrame) -> DataFrame:
    """Export order: playlists and entries by numeric pid, tracks and artists by name."""
    if name in ("playlists", "entries"):
        rest = ["pos", "track_uri"] if name == "entries" else ["playlist_name", "num_followers"]
        return df.orderBy(*cleaning.pid_order(), *rest)
    name_col = "track_name" if name == "tracks" else "artist_name"
    return df.orderBy(F.col(name_col), *[F.col(c) for c in df.columns if c != name_col])


def write_library(tables: dict[str, DataFrame], out: str, lenient: bool = False,
                  single_file: bool = True) -> dict[str, DataFrame]:
    """Write the four tables as ``<out>/<table>.csv`` in export order.

    The strict export is headerless; the lenient one writes its header line
    once.  Fields holding commas are quoted.  Returns the checkpointed rows that
    were written, so that reading them doesn't flatten the export again.
    """
    written = {}
    for name, df in tables.items():
        written[name] = ordered = export_order(name, df).checkpoint()
        if lenient:
            ordered = ordered.toDF(*LENIENT_HEADERS[name])
        # The one task that writes a single file only copies rows.
        sinks.write_csv(ordered.coalesce(1) if single_file else ordered, f"{out}/{name}.csv", header=lenient)
    return written


def normalize_library_files(spark: SparkSession, slices_path: str, out: str,
                            lenient: bool = False) -> DataFrame:
    """Read slice files, write the four tables as CSV under ``out`` and
    return them as ``table_name, f1..f6`` rows.

    The parsed playlists are written below the checkpoint root first, so each
    file is parsed once, also when an executor is lost.
    """
    playlists, _ = materialize(slices.read_slices(spark, slices_path), "playlists")
    return lib.as_rows(write_library(lib.library_tables(playlists, lenient), out, lenient))


def compact_csv(spark: SparkSession, root: str, work: str | None = None, batches: int = 3) -> DataFrame:
    """Stage the flat tables' fields as CSV parts, then merge each table's parts into one file.

    Every batch is appended below ``<work>/parts`` (a fresh folder below the
    checkpoint root unless given) and the merged tables are
    ``<work>/<table>.csv``.  Returns their content as ``table_name, f1..f6`` rows.
    """
    work = work or scratch_path(spark, "compact")
    merged = {}
    for kind in flat.KINDS:
        fields = tb.flat_fields(spark, root, kind)
        batch = F.pmod(F.xxhash64(*fields.columns), F.lit(batches))
        for number in range(batches):
            sinks.append_csv(fields.where(batch == number), f"{work}/parts/{kind}")
        merged[kind] = sinks.compact_csv(spark, f"{work}/parts/{kind}", f"{work}/{kind}.csv", fields.columns)
    return lib.as_rows(merged)


def slice_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per slice file: playlists, entries, empty playlists and the pid range."""
    return exports.slice_file_stats(tb.load(spark, root, "slice_playlists"))


def slice_pos_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Track elements whose own ``pos`` differs from their array index."""
    return exports.slice_pos_mismatches(tb.load(spark, root, "slice_playlists"))


def duplicate_slice_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Pids exported in two or more rows, with files and distinct versions."""
    return exports.duplicate_playlists(tb.load(spark, root, "slice_playlists"))


def playlist_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every playlist: when it was valid and what it changed."""
    return exports.playlist_history(tb.load(spark, root, "slice_playlists"))


def playlists_as_of(spark: SparkSession, root: str, dates: list[str] | tuple[str, ...] = NEW_YEARS) -> DataFrame:
    """Every playlist as it stood on each of ``dates``."""
    return exports.playlists_as_of(tb.load(spark, root, "slice_playlists"), list(dates))


def maintain_current_entries(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Entries of each playlist's newest version, after adding the stored export
    as one more batch to the table at ``path`` (a fresh one below the checkpoint
    root unless given)."""
    path = path or scratch_path(spark, "entries")
    versions.add_entries(tb.load(spark, root, "slice_playlists"), store.latest(spark, path).batch_id + 1, path)
    return versions.current_entries(spark, path)


def maintain_pair_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How many playlists now list two tracks together, after adding the stored
    export as one more batch to the table at ``path`` (a fresh one below the
    checkpoint root unless given)."""
    path = path or scratch_path(spark, "pairs")
    versions.add_pair_counts(tb.load(spark, root, "slice_playlists"), store.latest(spark, path).batch_id + 1, path)
    return versions.pair_counts(spark, path)


def upsert_playlists_latest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every exported version into the current playlist table at
    ``target`` (a fresh table below the checkpoint root unless given) and
    return the merged table."""
    target = target or scratch_path(spark, "playlists-current")
    return upsert_into_table(spark, tb.load(spark, root, "slice_playlists"), target)


def upsert_into_table(spark: SparkSession, updates: DataFrame, target: str,
                      buckets: int = 64) -> DataFrame:
    """Merge export rows into the playlist table stored at ``target``.

    The table is partitioned into ``buckets`` by a hash of the pid.  A merge
    reads only the buckets its rows touch (the semi join on the partition
    column prunes the others), keeps the newest version per pid, stages the
    merged buckets below the checkpoint folder and then replaces exactly
    those buckets.  Merging is idempotent, so a merge that stops part way is
    completed by running it again.  Returns the whole table.
    """
    fresh = exports.latest_versions(updates).withColumn(
        "bucket", F.pmod(F.xxhash64("pid"), F.lit(buckets)).cast("int"))
    current = read_playlist_table(spark, target, keep_bucket=True)
    if current is None:
        merged = fresh
    else:
        touched = fresh.select("bucket").distinct()
        affected = current.join(F.broadcast(touched), "bucket", "left_semi")
        merged = (exports.merge_latest(affected.drop("bucket"), fresh.drop("bucket"))
                  .withColumn("bucket", F.pmod(F.xxhash64("pid"), F.lit(buckets)).cast("int")))
    staged, staged_path = materialize(merged, "playlists-merge")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))
    remove_materialized(spark, staged_path)
    return read_playlist_table(spark, target)


def read_playlist_table(spark: SparkSession, target: str, keep_bucket: bool = False) -> DataFrame | None:
    """The stored playlist table, or None when nothing was merged yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    # A declared schema also reads a table whose merges have all been empty.
    table = spark.read.schema(PLAYLIST_TABLE).parquet(target)
    return table if keep_bucket else table.select(*exports.LATEST_COLUMNS)

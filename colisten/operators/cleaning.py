"""Table hygiene: de-duplication, comma replacement, export order, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colisten.functions.text import name_key, replace_commas_expr


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: rows sharing a key but differing elsewhere stay."""
    return df.distinct()


def replace_commas(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ',' by '.' in the given name columns; other columns pass."""
    return df.select(*[replace_commas_expr(c).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def sort_by_name(df: DataFrame, name: str, uri: str) -> DataFrame:
    """Rows in export order (name, then URI) with a 1-based ``seq``.

    The global sort range-partitions the rows; ``seq`` is then the row's
    offset inside its partition plus the sizes of all earlier partitions,
    so no single task ever holds the whole table.
    """
    ordered = df.orderBy(F.col(name).asc(), F.col(uri).asc())
    return with_sequence(ordered, [F.col(name).asc(), F.col(uri).asc()])


def pid_order(pid: str = "pid") -> list:
    """Numeric playlist order: integer pids first by value, the others after
    them in text order."""
    number = F.col(pid).try_cast("long")
    return [number.isNull().asc(), number.asc(), F.when(number.isNull(), F.col(pid)).asc()]


def sort_by_pid(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows by numeric pid, then the ``extra`` columns, with a 1-based ``seq``;
    the pid text breaks the remaining ties (``7`` and ``07``)."""
    keys = pid_order() + [F.col(c).asc() for c in (extra or [])] + [F.col("pid").asc()]
    return with_sequence(df.orderBy(*keys), keys)


def with_sequence(ordered: DataFrame, keys: list) -> DataFrame:
    """Attach a 1-based ``seq`` that follows the order of a sorted DataFrame.

    The range-partitioned sort output is tagged with its partition id and
    checkpointed, so partition membership is fixed.  ``seq`` is the row's
    rank inside its partition plus the sizes of all earlier partitions: the
    numbering runs in parallel and only the per-partition size table (one
    row per partition) is broadcast.
    """
    tagged = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_part").orderBy(*keys)
    local = tagged.withColumn("_local", F.row_number().over(w))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_local")).cast("long").alias("seq"),
                           *ordered.columns)


def conflicting_keys(df: DataFrame, kind: str, key: str) -> DataFrame:
    """Keys with two or more distinct whole rows: ``kind, uri, versions, rows``."""
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(F.col(key).alias("uri"))
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
            .where(F.col("versions") >= 2)
            .select(F.lit(kind).alias("kind"), "uri", "versions", "rows"))


def orphans(referring: DataFrame, ref_col: str, defining: DataFrame, key_col: str,
            kind: str) -> DataFrame:
    """Missing keys referenced by ``referring``: ``kind, missing_key, rows``.

    References are counted per key before they meet the defined keys, so one that
    much of the table refers to is a single row in the join.
    """
    keys = defining.select(F.col(key_col).alias("missing_key")).distinct()
    referred = referring.groupBy(F.col(ref_col).alias("missing_key")).agg(F.count(F.lit(1)).alias("rows"))
    return referred.join(keys, "missing_key", "left_anti").select(F.lit(kind).alias("kind"), "missing_key", "rows")


def duplicate_names(tracks: DataFrame) -> DataFrame:
    """Groups of different track URIs whose names share a normalised key.

    The key is computed once per distinct (uri, name), then the groups are
    formed by an aggregation; only groups of two or more URIs are listed.
    """
    keyed = (tracks.select("track_uri", "track_name").distinct()
             .select("track_uri", name_key("track_name").alias("name_key"))
             .where(F.col("name_key") != "").distinct())
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_set("track_uri")).alias("track_uris"))
            .where(F.size("track_uris") >= 2))

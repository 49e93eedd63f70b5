"""Resolving entries to artists and the tracks-per-artist average.

Two resolutions exist.  The join-based one matches every entry to every
tracks row with its URI and every such row to every artists row with its
artist URI, so repeated keys multiply.  The lookup-based one resolves each
track to exactly one artist (the smallest artist URI among its rows) and
only confirms that the artist exists, so repeated keys never multiply.

Both count per (playlist, artist), take the mean count per artist within a
playlist and then the unweighted mean over playlists.

Plans collapse entries to ``(pid, track_uri, m)`` before any join: a
playlist that repeats one track hundreds of times then costs one row, the
partial aggregate runs map-side, and the joins shuffle far fewer rows.  A
hot track (one that sits in a large share of all playlists) is split across
tasks by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = ["pid", "pos", "track_uri", "track_name", "duration_ms", "artist_uri",
                    "album_uri", "album_name", "artist_name"]


def enrich_entries(entries: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Entries with their track and artist attributes, by two inner joins.

    Orphans drop; repeated track or artist rows fan out.
    """
    return (entries.join(tracks, "track_uri").join(artists, "artist_uri")
            .select(*ENRICHED_COLUMNS))


def entry_multiplicity(entries: DataFrame) -> DataFrame:
    """``(pid, track_uri, m)``: how many entry rows list a track in a playlist."""
    return entries.groupBy("pid", "track_uri").agg(F.count(F.lit(1)).alias("m"))


def track_artist_weights(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``(track_uri, artist_uri, w)``: join matches one entry earns per artist.

    ``w`` is the number of (tracks row, artists row) combinations that join
    an entry of the track to the artist; it equals the fan-out of
    :func:`enrich_entries` without materialising it.
    """
    artist_rows = artists.groupBy("artist_uri").agg(F.count(F.lit(1)).alias("a"))
    return (tracks.select("track_uri", "artist_uri").join(artist_rows, "artist_uri")
            .groupBy("track_uri", "artist_uri").agg(F.sum("a").alias("w")))


def matches_per_artist(multiplicity: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Join matches per ``(pid, artist_uri)``, as ``count``, from an :func:`entry_multiplicity`."""
    return (multiplicity.join(track_artist_weights(tracks, artists), "track_uri")
            .groupBy("pid", "artist_uri").agg(F.sum(F.col("m") * F.col("w")).alias("count")))


def artist_track_counts(entries: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Rows of :func:`enrich_entries` per ``(pid, artist_uri)``, as ``count``."""
    return matches_per_artist(entry_multiplicity(entries), tracks, artists)


def resolve_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``(track_uri, artist_uri)``: each track's smallest artist URI, kept only
    when that artist has at least one artists row."""
    first_artist = tracks.groupBy("track_uri").agg(F.min("artist_uri").alias("artist_uri"))
    return first_artist.join(artists.select("artist_uri").distinct(), "artist_uri", "left_semi")


def lookup_artists(entries: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``(pid, artist_uri)`` per entry whose track resolves to an existing
    artist; entry repeats are kept and never multiplied."""
    return entries.join(resolve_artists(tracks, artists), "track_uri").select("pid", "artist_uri")


def lookup_track_counts(entries: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Counted entries per ``(pid, artist_uri)`` under the lookup resolution."""
    return (entry_multiplicity(entries).join(resolve_artists(tracks, artists), "track_uri")
            .groupBy("pid", "artist_uri").agg(F.sum("m").alias("count")))


def playlist_tracks_per_artist(counts: DataFrame, key: str = "artist_uri") -> DataFrame:
    """Per playlist: matched entries divided by distinct artists (``ratio``)."""
    return counts.groupBy("pid").agg((F.sum("count") / F.count(key)).alias("ratio"))


def mean_over_playlists(ratios: DataFrame) -> DataFrame:
    """Unweighted mean of the per-playlist ratios; one row, NULL when empty."""
    return ratios.agg(F.avg("ratio").alias("result"))


def avg_tracks_per_artist(entries: DataFrame, tracks: DataFrame, artists: DataFrame,
                          resolve: str = "join") -> DataFrame:
    """Mean over playlists of (matched entries / distinct artists).

    ``resolve='join'`` multiplies on repeated keys; ``'lookup'`` resolves
    each track to one existing artist.
    """
    if resolve == "join":
        counts = artist_track_counts(entries, tracks, artists)
    elif resolve == "lookup":
        counts = lookup_track_counts(entries, tracks, artists)
    else:
        raise ValueError(f"resolve must be 'join' or 'lookup', not {resolve!r}")
    return mean_over_playlists(playlist_tracks_per_artist(counts))


def avg_tracks_per_album(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Mean over playlists of matched entries per distinct album, resolving
    albums by joining every tracks row of a track (repeated keys multiply)."""
    album_weights = (tracks.groupBy("track_uri", "album_uri")
                     .agg(F.count(F.lit(1)).alias("w")))
    counts = (entry_multiplicity(entries).join(album_weights, "track_uri")
              .groupBy("pid", "album_uri").agg(F.sum(F.col("m") * F.col("w")).alias("count")))
    return mean_over_playlists(playlist_tracks_per_artist(counts, key="album_uri"))


def sample_playlists(entries: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Entries of a random sample of playlists: each pid is kept with
    probability ``fraction``, decided by a seeded hash of the pid so all of a
    playlist's entries stay or go together, on every executor alike."""
    bucket = F.pmod(F.xxhash64(F.col("pid"), F.lit(seed)), F.lit(1 << 30))
    return entries.where(bucket < F.lit(int(fraction * (1 << 30))))


def sampled_avg_tracks_per_artist(entries: DataFrame, tracks: DataFrame, artists: DataFrame,
                                  fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate of the join-based average from a playlist sample, with the
    number of sampled playlists that have a matched entry."""
    counts = artist_track_counts(sample_playlists(entries, fraction, seed), tracks, artists)
    return (playlist_tracks_per_artist(counts)
            .agg(F.avg("ratio").alias("result"), F.count(F.lit(1)).alias("sampled_playlists")))

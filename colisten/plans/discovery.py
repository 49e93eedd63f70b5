"""Jobs that find popular tracks, frequent sets and graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colisten.operators import communities, cores, embeddings, graph, itemsets, lsh, popularity, reach, recommend, sequences
from colisten.session import scratch_path
from colisten.sources import tables as tb

# Named choices of slice files, by what their names begin with.
FILE_CHOICES = {"all": [""], "slices": ["library.slice."], "updates": ["library.update."]}


def track_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per track: entry rows and distinct playlists that list it."""
    return popularity.track_popularity(tb.valid_entries(spark, root))


def top_tracks_by_playlists(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` tracks found in the most distinct playlists, ranked."""
    return popularity.top_tracks_by_playlists(tb.valid_entries(spark, root), k)


def playlist_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many playlists have each number of entries."""
    return popularity.playlist_length_distribution(tb.valid_entries(spark, root))


def approx_track_reach(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct playlists per track."""
    return popularity.approx_track_reach(tb.valid_entries(spark, root))


def approx_playlist_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of playlist length."""
    return popularity.approx_length_quantiles(tb.valid_entries(spark, root))


def frequent_track_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered track pairs shared by at least half a percent of playlists."""
    return itemsets.frequent_track_pairs(tb.valid_entries(spark, root))


def frequent_track_sets(spark: SparkSession, root: str) -> DataFrame:
    """Track sets in at least five percent of playlists, and in at least 50."""
    return itemsets.frequent_track_sets(tb.valid_entries(spark, root))


def association_rules_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Rules 'playlists with these tracks also hold that track' with confidence and lift."""
    return itemsets.association_rules(tb.valid_entries(spark, root))


def frequent_track_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Orders of two or more tracks that at least half a percent of the curated playlists follow."""
    return sequences.frequent_track_sequences(tb.load(spark, root, "curated_entries"))


def core_tracks(spark: SparkSession, root: str) -> DataFrame:
    """How deep each track of the curated playlists sits in their dense heart."""
    return cores.core_tracks(tb.load(spark, root, "curated_entries"))


def track_reach_by_files(spark: SparkSession, root: str, path: str | None = None,
                         choices: dict[str, list[str]] = FILE_CHOICES) -> DataFrame:
    """Playlists per track in each choice of slice files, estimated from sketches stored at
    ``path`` (a fresh folder below the checkpoint root unless given)."""
    path = path or scratch_path(spark, "reach")
    reach.add_reach_summaries(tb.load(spark, root, "slice_playlists"), path)
    return reach.track_reach(spark, path, choices)


def track_cooccurrence_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-occurrence graph, labelled by the smallest track."""
    return graph.connected_components(tb.valid_entries(spark, root))


def track_communities(spark: SparkSession, root: str) -> DataFrame:
    """Tracks of the curated playlists, grouped by what is played together."""
    return communities.track_communities(tb.load(spark, root, "curated_entries"))


def track_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of tracks on the co-occurrence graph weighted by shared playlists."""
    return graph.pagerank(tb.valid_entries(spark, root))


def approx_similar_tracks_minhash(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Near-duplicate track links found by MinHash LSH and verified exactly."""
    return lsh.similar_tracks(tb.valid_entries(spark, root), threshold)


def track_embeddings(spark: SparkSession, root: str, dim: int = 16) -> DataFrame:
    """A vector per track learned from the tracks near it in playlist order."""
    return embeddings.track_embeddings(tb.valid_entries(spark, root), dim=dim)


def recommend_playlist_continuation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``k`` new catalogue tracks per playlist from its tracks' most similar tracks."""
    return recommend.recommend(tb.valid_entries(spark, root), k, catalogue=tb.valid_tracks(spark, root))

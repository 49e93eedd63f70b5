"""Find names that are nearly equal, by the three-character pieces they share.

The similarity of two names is the number of pieces in both over the number in
either.  All pairs above a threshold are found without comparing all names: order
each name's pieces from the rarest to the most common.  Names of at least this
similarity then share a piece among the first few of both, whose number follows
from the name's size.  So common pieces bring names together only where a name has
little else.

Names travel to each of their first pieces with all their pieces, as numbers.  They
are compared where they meet, and only similar pairs go on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colisten.functions.text import name_key
from colisten.operators.cleaning import with_sequence
from colisten.operators.pairing import dense_ids
from colisten.session import materialize

PIECE = 3


def name_pieces(name: str) -> Column:
    """The distinct runs of three characters of a name; a shorter name is its own only piece."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(name) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda at: F.substring(F.col(name), at, F.lit(PIECE))))


def similar_names(names: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(name_a, name_b, similarity)`` for each pair of the distinct, non-empty ``name`` values, ``name_a < name_b``."""
    pieces = names.select("name", name_pieces("name").alias("pieces"))
    each = pieces.select("name", F.explode("pieces").alias("piece"))
    common = each.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "piece")
    rarity = with_sequence(common, [F.col("n"), F.col("piece")]).select("piece", F.col("seq").cast("int").alias("place"))
    ranked = each.join(rarity, "piece").groupBy("name").agg(F.array_sort(F.collect_list("place")).alias("pieces"))
    ids = dense_ids(names, "name", "id")
    ranked, _ = materialize(ranked.join(ids, "name").select("id", "pieces"), "name-pieces")
    # A partner shares at least threshold * size pieces, so one of them comes before the last of that many.
    size = F.size("pieces")
    first = F.slice("pieces", F.lit(1), (size - F.ceil(size * threshold) + 1).cast("int"))
    marked = ranked.select("id", "pieces", F.explode(first).alias("piece"))
    size_a, size_b = F.size("pieces_a"), F.size("pieces_b")
    alike = (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * threshold) & (F.col("a") < F.col("b"))
    # Exploding a single list makes sure that it is computed once per pair, after the cheap tests.
    met = (marked.toDF("a", "pieces_a", "piece").join(marked.toDF("b", "pieces_b", "piece").hint("merge"), "piece").where(alike)
           .select("a", "b", "piece", (size_a + size_b).alias("total"),
                   F.explode(F.array(F.array_intersect("pieces_a", "pieces_b"))).alias("both")))
    shared = F.size("both")
    # A pair meets at each piece that is among the first of both; the rarest one counts.
    similar = (met.where(F.col("both")[0] == F.col("piece"))
               .select("a", "b", (shared / (F.col("total") - shared)).alias("similarity")).where(F.col("similarity") >= threshold))
    return (similar.join(ids.toDF("name_a", "a"), "a").join(ids.toDF("name_b", "b"), "b")
            .select("name_a", "name_b", "similarity"))


def similar_artist_names(artists: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(name_a, name_b, similarity, uris_a, uris_b)``: artists whose names are nearly equal.

    Names are compared without regard to case, Unicode form and spacing.  Each
    side lists the URIs that have the name, sorted.
    """
    keyed = artists.select("artist_uri", name_key("artist_name").alias("name")).where("name != ''")
    names, _ = materialize(keyed.groupBy("name").agg(F.array_sort(F.collect_set("artist_uri")).alias("uris")), "artist-names")
    return (similar_names(names, threshold)
            .join(names.toDF("name_a", "uris_a"), "name_a").join(names.toDF("name_b", "uris_b"), "name_b")
            .select("name_a", "name_b", "similarity", "uris_a", "uris_b"))

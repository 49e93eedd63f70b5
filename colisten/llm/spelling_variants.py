"""Group the spellings of a word: rare forms one edit away from a common one.

Two words are near when one inserted, deleted or replaced character turns one into
the other.  One word of a pair is cut into two disjoint chunks, the other offers its
grams of the same lengths with their places.  The edit lies in one chunk, so the
other chunk is also a gram: in the same place, or one further where the words'
lengths differ.

The half of a common word's beginning is shared by very many words.  So the chunk
that holds the edit is cut into two again, by the same rule, and both chunks that
agree make up the join's key: all of a word but a quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colisten.session import materialize, remove_materialized

LETTERS = "a-zÀ-ÿ"    # A-Z are lower-cased first
MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10          # a form occurs this many times as often as its variant
_QUARTERS = 4


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: how often each whole run of letters occurs in the texts."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _keys(word: str, longer: int) -> Column:
    """Hashes of a word without one quarter of its length less ``longer``, for every quarter.

    With ``longer`` 0 these are a word's own chunks.  With 1 they are its grams
    that stand where a word one character shorter has its chunks.
    """
    length = F.char_length(word) - longer

    def key(quarter: int) -> Column:
        start = F.floor(length * quarter / _QUARTERS).cast("int")
        end = F.floor(length * (quarter + 1) / _QUARTERS).cast("int")
        return F.xxhash64(length, F.lit(quarter), F.substring(word, F.lit(1), start),
                          F.substring(word, end + 1 + longer, F.char_length(word)))

    return F.array(*[key(quarter) for quarter in range(_QUARTERS)])


def near_words(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``: every pair of near words of ``(word, n)``, once."""
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_keys("word", 0)).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"),
                         F.explode(F.concat(_keys("word", 0), _keys("word", 1))).alias("key"))
    once = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    return (chunks.join(grams, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for rows ``(word, form)``: the end of each chain of forms.

    Every step doubles how far the roots reach.  Forms grow more frequent along
    a chain, so it has an end.
    """
    roots, path = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved"))
        moved, new_path = materialize(moved, "spelling-roots")
        remove_materialized(forms.sparkSession, path)
        roots, path = moved.select("word", "root"), new_path
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts.

    ``form`` is the most frequent near word, ties to the smallest, if it occurs
    ``dominance`` times as often; ``root`` is where the forms of forms end.
    Words shorter than ``min_letters`` or rarer than ``min_count`` are left out.
    Null and empty texts have no words; repeated rows count each.  Only ``text``
    is read.
    """
    words, _ = materialize(word_counts(docs, min_letters, min_count), "spelling-words")
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = (near_words(words).select(F.inline(sides)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")))
    best, _ = materialize(best, "spelling-near")
    common = F.col("near_n") >= F.lit(dominance) * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"))
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

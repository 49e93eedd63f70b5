"""Jobs over a folder of stored tables, one per operator: ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten.llm import (decontamination, line_dedup, packing, piece_codec, quality_classifier, quality_rules,
                          sentence_dedup, simhash, suffix_dedup, toxicity, url_reputation, word_runs)
from colisten.sources.tables import load

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(load(spark, root, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's rule measurements, and whether it is kept."""
    rows = quality_rules.ledger(load(spark, root, "documents"))
    base, failed = quality_rules.rejected("base-1"), quality_rules.rejected("corpus-1")
    return rows.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                       "measures.n_dup_lines", "measures.n_repeat_words", base.alias("base_failed"),
                       (~(base | failed)).alias("kept"), F.col("failed").alias("failed_rules"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies inside a passage of a benchmark item."""
    found = decontamination.find_items(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select("doc.doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def packed_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's pieces lie in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(load(spark, root, "documents"), tokenizer, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def piece_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids, and of the text that they decode to.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_codec.encode_documents(load(spark, root, "documents"), model)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without the lines an earlier document already has."""
    edited = line_dedup.remove_shared_lines(load(spark, root, "documents"))
    return edited.select("doc.doc_id", "text", "n_removed")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without passages that an earlier place already has."""
    edited = sentence_dedup.remove_repeated_sentences(load(spark, root, "documents"))
    return edited.select("doc.doc_id", "text", "n_removed")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url, by rule or by its host's reputation."""
    return url_reputation.judge_urls(load(spark, root, "pages"), URL_RULES, bad=url_reputation.junk_page("html"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score; 0.3 and more counts as good."""
    scored = quality_classifier.score_quality(load(spark, root, "documents"), load(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score; 0.5 and more counts as toxic."""
    scored = toxicity.score_toxicity(load(spark, root, "documents"), load(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to 200-byte strings that also start elsewhere."""
    edited = suffix_dedup.remove_repeated_bytes(load(spark, root, "documents"))
    return edited.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_run_digests(docs: DataFrame) -> DataFrame:
    """What repeats over and over in each document: the run with the most repeats, and digests of the rest."""
    found = word_runs.collapse_runs(docs)
    # Runs come by start and period, and only more repeats than before replace the best.
    best = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

"""Piece encoding and decoding against the sentencepiece library itself."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from colisten.llm import piece_codec, queries


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_random_texts_round_trip(model_path, library):
    rng = random.Random(3)
    parts = ["a", "e", "s", "the", "ing", " ", "  ", " " * 11, " " * 27, "\n", "\t", "▁", "é", "é", "漢", "😀", "\0",
             "===", "0", "1", "<s>", "<0x41>", "‍", ""]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000))]
    codec = piece_codec.PieceCodec(model_path)
    for text, ids in zip(texts, codec.encode(texts)):
        assert unpacked(ids) == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids) == library.decode(unpacked(ids))


def test_any_ids_decode(model_path, library):
    rng = random.Random(4)
    codec = piece_codec.PieceCodec(model_path)
    for _ in range(4000):
        kinds = [(0, 4), (3, 259), (0, library.vocab_size())]
        ids = [rng.randrange(*rng.choice(kinds)) for _ in range(rng.randrange(9))]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_small_caches_change_nothing(model_path, library, monkeypatch):
    monkeypatch.setattr(piece_codec, "CACHED_WORDS", 3)
    monkeypatch.setattr(piece_codec, "CACHED_PAIRS", 3)
    codec = piece_codec.PieceCodec(model_path)
    for text in ["one two three four five", "five six one", "six seven two eight", "one two three four five"]:
        assert unpacked(codec.encode([text])[0]) == library.encode(text, add_bos=True, add_eos=True)


def test_documents_with_odd_rows(spark, model_path, library):
    texts = [None, "", "same", "same", "x" * 300_000, "word " * 50_000, "\n" * 1000]
    docs = spark.createDataFrame([(None if i == 2 else i // 2, t, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    got = piece_codec.encode_documents(docs, model_path).collect()
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert sorted((unpacked(r["ids"]), r["n_tokens"], r["decoded"]) for r in got) == sorted(
        (ids, len(ids), t or "") for ids, t in zip(expected, texts))
    assert piece_codec.encode_documents(docs.where("false"), model_path).collect() == []
    alone = docs.select(piece_codec.encode_column("text", model_path).alias("ids"))
    again = alone.select("ids", piece_codec.decode_column("ids", model_path).alias("decoded")).collect()
    assert sorted(map(tuple, again)) == sorted((r["ids"], r["decoded"]) for r in got)


def test_query_encodes_each_text_once(spark, data_dir):
    digests = queries.piece_round_trip(spark, os.path.join(data_dir, "sf0.001"))
    plan = digests._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("convert(text") == 1
    text = F.sha2(F.col("text").cast("binary"), 256)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", text.alias("own"))
    assert digests.join(docs, "doc_id").where("own != decoded_sha256").count() == 0

"""Token counts, token files and packing give back exactly what the libraries make of whole texts."""

import os
import random
import re
import time
import timeit
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import cutting_stock, packing, token_counts, token_files, tokens


def _ids(path, text, end):
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_the_whole_text(vocabularies, name):
    with open(os.path.join(vocabularies, name), "rb") as f:
        encoder = tokens.Encoder(f.read())
    rng = random.Random(5)
    # Made-up texts of characters that tokenizers treat in special ways.
    parts = [*"abAB19 '.,!<|>s\n\t\r\x0b\x1c\x85  　é́İΣ中​▁", "<|endoftext|>",
             "'s", "the ", "a.", "9,", "\U0001f44d\U0001f3fd", *"HTWYJI#$&*%;:?", "\u0331", "\u0308", "\u030a", "###", "Word",
             "<|ENDOFTEXT|>", "<|startoftext|>", "\u00b2", "'S"]
    for _ in range(12000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert encoder.ids(text) == encoder._encode(text), repr(text)


def test_known_words_cost_less_than_a_pattern_search(vocabularies):
    with open(os.path.join(vocabularies, "word_bpe_49k.json"), "rb") as f:
        encoder = tokens.Encoder(f.read())
    text = "The words of this text, known by now, are only looked up. " * 1000
    encoder.ids(text)
    search, encode = [], []
    for _ in range(50):  # in turns, so that a slow moment meets both
        search.append(timeit.timeit(lambda: re.findall(r"\S+", text), time.process_time, number=1))
        encode.append(timeit.timeit(lambda: encoder.ids(text), time.process_time, number=1))
    assert min(encode) < 1.4 * min(search)


def test_counts_equal_the_library(spark, texts, vocabularies):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    counted = token_counts.count_tokens(texts, path, limit=100)
    assert counted.columns.count("n_tokens") == 1
    given = {r.doc_id: r.text or "" for r in texts.collect()}
    for r in counted.collect():
        n = len(model.encode(given[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(given[r.doc_id].encode()), n, n > 100)


def test_frequent_words_are_counted_over_all_documents(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(token_counts, "COUNTED_AT_ONCE", 50)
    met = []
    monkeypatch.setattr(token_counts, "frequent_lengths", lambda *args, f=token_counts.frequent_lengths: met.append(f(*args)) or met[-1])
    # Made-up texts: 6,000 words that stand once each, and three that stand twice, far apart.
    rows = [(i, f"once{i}" + (f" twice{i % 2500}" if i % 2500 < 3 and i < 5000 else "")) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_counts.count_tokens(docs, os.path.join(vocabularies, "piece_bpe_32k.model"))
    assert set(met[0]) == {" twice0", " twice1", " twice2"}


def test_token_files_read_back_in_order(spark, texts, vocabularies, tmp_path):
    path, folder = os.path.join(vocabularies, "word_bpe_49k.json"), str(tmp_path / "files")
    token_files.write_token_files(texts, path, 2, folder)
    back = token_files.read_token_files(spark, folder).orderBy("start").collect()
    given = {r.doc_id: r.text for r in texts.collect()}
    assert [r.doc_id for r in back] == sorted(r.doc_id for r in texts.collect())
    start = 0
    for r in back:
        ids = _ids(path, given[r.doc_id], 2)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_ranks_of_every_width_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], "<u4")
    control, data = token_files.encode_ranks(ranks)
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4
    assert (token_files.decode_ranks(control, data) == ranks).all()


def test_every_token_is_packed_once(spark, texts, vocabularies, tmp_path):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    unique = texts.dropDuplicates(["doc_id"])
    rows = packing.pack(unique, path, 1, str(tmp_path / "packed")).orderBy("doc_id", "start").collect()
    for doc in unique.collect():
        ids, at = _ids(path, doc.text, 1), 0
        for r in (r for r in rows if r.doc_id == doc.doc_id):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and set(ends) == set(range(len(ends)))


def test_empty_tables(spark, texts, vocabularies, tmp_path):
    none = texts.limit(0)
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    token_files.write_token_files(none, path, 2, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
    assert packing.pack(none, path, 1, str(tmp_path / "packed")).count() == 0
    assert token_counts.count_tokens(none, os.path.join(vocabularies, "piece_bpe_32k.model")).count() == 0


def test_cutting_plan_meets_the_demand_with_little_waste():
    rng = np.random.default_rng(3)
    sizes, demand = np.unique(rng.integers(1, 64, 20_000), return_counts=True)
    patterns, times = cutting_stock.solve(sizes, demand.astype(float), 64)
    assert np.allclose(patterns @ times, demand) and (sizes @ patterns <= 64).all()
    assert times.sum() <= 1.02 * (sizes @ demand) / 64
    plan, left = cutting_stock.rounded_plan(sizes, demand, 64)
    assert (sum(uses * pattern for pattern, uses in plan) + left == demand).all() and (left >= 0).all()

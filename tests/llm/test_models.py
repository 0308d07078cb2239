"""Token counts, packing, archives, embeddings and quality scores."""

import hashlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chorus.llm import packing, quality, token_counts, tokens, vectors, warc

PARTS = ["a", " ", "  ", "\n", "'", "s", "'re", "é", "9", "12", ".", ",", "!!", "\t", "<|endoftext|>", "語", "x.y", " ", "can't", "\r\n"]


def test_encoder_equals_the_library(tokenizer):
    library, encoder, rng = Tokenizer.from_file(tokenizer), tokens.TextEncoder(tokenizer), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(15)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    for _ in range(300):
        text = "".join(rng.choices(PARTS, k=rng.randrange(50, 400)))
        assert tokens.count_in_chunks(encoder, text, rng.randrange(30, 80), rng.randrange(4, 20)) == len(
            library.encode(text, add_special_tokens=False).ids), text


def test_counts_of_odd_documents(odd_documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    want = sorted((len(library.encode(r.text or "").ids), len((r.text or "").encode())) for r in odd_documents.collect())
    assert sorted((r.n_tokens, r.n_bytes) for r in token_counts.count_tokens(odd_documents, tokenizer).collect()) == want
    assert token_counts.count_tokens(odd_documents.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("weights", [None, {"a": 3, "b": 1}])
def test_packing_is_a_round_trip(spark, odd_documents, tokenizer, weights):
    ids = [(i, f"text number {i} " * (i % 90), "ab"[i % 2], "x") for i in range(10, 200)]
    docs = odd_documents.where("doc_id > 2").union(spark.createDataFrame(ids, odd_documents.schema)).repartition(5)
    pieces = packing.pack_documents(docs, tokenizer, weights=weights).toPandas()
    encoder = tokens.TextEncoder(tokenizer)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        text = docs.where(F.col("doc_id") == doc_id).first().text if doc_id < 15 else f"text number {doc_id} " * (doc_id % 90)
        assert b"".join(own.ids) == encoder.encode(text or "") + bytes(4)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    full = pieces.groupby("sequence_id").length.sum()
    assert (full.iloc[:-1] == 1024).all() and full.iloc[-1] <= 1024 and list(full.index) == list(range(len(full)))


@pytest.mark.parametrize("weights", [None, {"s1": 5, "s2": 1, None: 2}])
def test_many_sources_are_packed_as_few(spark, tokenizer, monkeypatch, weights):
    rows = [(i, f"text number {i} " * (i * 7 % 90), f"s{i % 6}" if i % 7 else None) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4, "doc_id")
    few = packing.pack_documents(docs, tokenizer, weights=weights).collect()
    monkeypatch.setattr(packing, "MOST_QUEUES", 3)
    assert sorted(packing.pack_documents(docs, tokenizer, weights=weights).collect()) == sorted(few)


def test_windows_hold_the_mixture():
    turns = packing.Turns(np.array([60_000, 30_000, 10_000]), np.array([6, 3, 1]), 100)
    order = np.sort(np.concatenate([turns.place(q, np.arange(n)) for q, n in enumerate((600, 300, 100))]))
    assert (order == np.arange(1000) * 100).all()
    held = np.histogram(turns.place(0, np.arange(600)), np.arange(0, 100_001, 1000))[0]
    assert held.min() >= 5 and held.max() <= 7


def test_archives_are_a_round_trip(spark):
    long, rows = "<p>é page</p>" * 200, []
    rows = [(1, "http://a/?q=ü x", long), (9, "http://b", long), (5, None, long), (2, "http://c\r\nX: y", "short"), (3, "u", "short"),
            (4, "u", None), (None, "u", long), (9, "http://b", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = warc.read_archives(warc.write_archives(pages, warc.archive_root(pages))).collect()
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.refers_to or 0) for r in out) == sorted(
        (i or 0, len((h or "").encode()), digest(h), 9 if h == long and i != 9 else 0) for i, _, h in rows)
    assert all((r.payload is None) == (r.record_type == "revisit") == (r.refers_to is not None) for r in out)
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.archive_root(pages))).count() == 0


def test_damaged_archives_fail():
    record = warc.record_bytes(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    frame = warc.zstandard.ZstdCompressor().compress(record)
    assert [warc.parse_record(x)["payload"] for x in warc.read_frames(io.BytesIO(frame * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError):
        list(warc.read_frames(io.BytesIO(frame + frame[:-5])))
    for damaged in (record[:-1], record.replace(b"payload\r", b"pay1oad\r"), record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_VECTORS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    values = np.repeat(centres, 10, axis=0) + rng.normal(size=(200, 16)) * 0.28
    labels = rng.integers(0, 2, 200)
    rows = [(i, [float(np.float32(x)) for x in v], int(k)) for i, (v, k) in enumerate(zip(values, labels))]
    odd = [(300, None, 1), (301, [], 1), (302, [0.0] * 16, 1), (303, [float("nan")] * 16, 1), (304, rows[0][1], None), (305, [None] * 16, 1), (306, [1.0], 1)]
    out = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows])
    norm = np.linalg.norm(x, axis=1)
    linked = (x @ x.T / norm / norm[:, None] >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 100 and [out[i].n_links for i in range(200)] == linked.sum(axis=1).tolist()
    assert all(out[i].component_id <= i and out[out[i].component_id].kept for i in range(200))
    assert all(out[r[0]].n_links == 0 and out[r[0]].kept for r in odd)


def test_quality_on_held_out_documents(spark, odd_documents):
    rng = random.Random(4)
    good = lambda: " ".join(f"{rng.choice(['river', 'house', 'walks', 'under', 'green'])}{rng.choice(['', 's', 'ly'])}" for _ in range(60)) + "."
    bad = lambda: " ".join(rng.choice(["BUY!!!", "$$$", "click|here"]) for _ in range(60))
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    model = quality.train_quality_model(docs, labels)
    held = quality.score_quality(docs, model).where("held_out").collect()
    assert len(held) > 100 and np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.97
    out = quality.score_quality(odd_documents, model)
    assert out.count() == odd_documents.count() and dict(out.dtypes)["score"] == "double"
    assert quality.train_quality_model(docs, labels.limit(0)) is None
    assert quality.score_quality(docs.limit(3), None).first().score == 0.5

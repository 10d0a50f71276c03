"""Packing and token files: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adtrail.llm import packing, token_store
from adtrail.llm.tokens import Encoder, tokenizer_path

ODD_TEXTS = ["", None, "a", "two  spaces\n \n and\tmore ", " 　x\x85y\x1cz", "<|endoftext|> it's 12,5 é", "\n\n", "word " * 5000]


def plain_ids(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice(["alpha", "béta", "gamma,", "x1"]) for _ in range(rng.randrange(2500))) for _ in range(40)]
    rows = [(3 * i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, texts[1], 0), (3, texts[1], 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int")


def test_pieces_are_encoded_like_whole_texts():
    own = Encoder(tokenizer_path()).encode(ODD_TEXTS)
    assert [np.frombuffer(ids, dtype="<u4").tolist() + [0] for ids in own] == [plain_ids(t) for t in ODD_TEXTS]


def test_every_id_is_packed_once(docs):
    texts = {(r.doc_id, len(ids)): ids for r in docs.collect() for ids in [plain_ids(r.text)]}
    pieces = packing.pack(docs).collect()
    windows, spans = {}, {}
    for p in pieces:
        ids = texts[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert len(ids) == p.length and np.frombuffer(p.ids, dtype="<u4").tolist() == ids
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        spans.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
    copies = {key: 3 if key == (3, 1) else 1 for key in texts}
    assert {key: sum(n for _, n in found) for key, found in spans.items()} == {key: copies[key] * key[1] for key in texts}
    assert sum(p.length for p in pieces) > 0.97 * packing.WINDOW * (len(windows) - 1)


def test_query_gives_checksums_of_the_packed_ids(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {(r.doc_id, len(ids)): ids for r in docs.collect() for ids in [plain_ids(r.text)]}
    for p in packing.packed_documents(spark, str(tmp_path)).collect():
        assert p.ids_crc32 == crc(texts[p.doc_id, p.doc_tokens][p.start : p.start + p.length])


@pytest.mark.parametrize("lengths", [[600] * 50, [1023], list(range(1, 1024)) * 3, [700] * 30 + [324] * 10 + [5] * 40])
def test_plan_leaves_little_padding(lengths):
    histogram = np.bincount(lengths, minlength=packing.WINDOW)
    plan = packing.make_plan(histogram)
    assert (plan.sequences + plan.cut_sequences) * packing.WINDOW <= 1.01 * sum(lengths) + packing.WINDOW


def test_token_files_round_trip(spark, docs, tmp_path):
    manifest = token_store.write_token_files(docs, f"file://{tmp_path}/store")
    got = token_store.read_token_files(manifest).orderBy("start").collect()
    rows = sorted(((r.doc_id, plain_ids(r.text)) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [doc_id for doc_id, _ in rows]
    starts = np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()
    assert [r.start for r in got] == starts
    want = {doc_id: ids for doc_id, ids in rows}
    assert all(np.frombuffer(r.ids, dtype="<u4").tolist() == want[r.doc_id] for r in got)


def test_one_document_is_read_alone_and_damage_is_seen(tmp_path):
    path = f"{tmp_path}/one.zst"
    writer = token_store.FrameWriter(path)
    for i in range(5):
        writer.add(i, bytes([i, 0, 0, 0]) * 100)
    writer.close()
    assert list(token_store.read_documents(path, [3])) == [(3, 300, bytes([3, 0, 0, 0]) * 100)]
    data = bytearray(open(path, "rb").read())
    data[-9 - 12 * 5 + 8] ^= 1  # made-up damage: the first frame's checksum
    open(path, "wb").write(data)
    with pytest.raises(ValueError):
        list(token_store.read_documents(path, [0]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs).count() == 0
    assert token_store.read_token_files(token_store.write_token_files(docs, "/nowhere")).count() == 0

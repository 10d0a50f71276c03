"""The corpus pipeline on a small corpus with one case for each stage, and columns that could clash."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from adtrail.llm.tokens import tokenizer_path

CLASHES = ["_raw", "_toxicity", "_features", "toxic", "part", "kept_id", "kept_text", "_kept_text", "_strict", "_spans", "row", "spans", "item_ids"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up texts: clean, toxic, near copies, a benchmark passage and personal data."""
    rng = random.Random(21)
    words = [f"word{i}" for i in range(300)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, some(60) + (" you zorbulen grimpfen" if i % 4 == 3 else "")) for i in range(400)]
    item, copied = some(15), some(80)
    rows += [(1000, copied), (1001, copied + " end"), (1002, copied), (1003, some(20) + " " + item), (1004, some(20) + " write to jo@mail.example now")]
    rows += [(1005, None), (1006, ""), (1007, some(20_000))]
    root = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 3)) for i, _ in rows[:300]], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_every_stage_takes_effect(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, tables).orderBy("doc_id", "start").collect()
    ids = {}
    for p in pieces:
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, dtype="<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    found = {i: tokenizer.decode(own[:-1]) for i, own in ids.items()}
    clean = {i for i in range(400) if i % 4 != 3}
    assert clean | {1000, 1004, 1005, 1007} == set(found)  # empty texts are one group
    assert all(found[i] == (texts[i] or "") for i in found if i != 1004)
    assert "jo@mail.example" not in found[1004] and found[1004].startswith(texts[1004][:30])


def test_stages_keep_columns_of_any_name(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", *[f"doc_id + {i} as {name}" for i, name in enumerate(CLASHES)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        rows = out.where("doc_id >= 380").collect()
        assert rows and all(r[c] == r.doc_id + i for r in rows for i, c in enumerate(CLASHES)), name


def test_empty_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.count() == 0

"""The corpus pipeline on small documents made up for the test: what each stage keeps."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cellshare.sources.sinks import new_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hashes string, shift int"
SHARED = "A line that many of these documents hold, at least five of them."


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item = text(20)
    plain = {i: text(60) for i in range(12)}
    texts = plain | {20: plain[0], 21: plain[1] + " more", 22: text(30) + " " + item, 30: None, 31: "", 32: " \n ", 33: text(9000)}
    texts |= {i: f"{text(40)}\n{SHARED}\n{text(5)}" for i in range(40, 46)}
    rows = [(i, x, None if i % 5 else "en", None if i % 7 == 0 else "ab"[i % 2], 7, "h", 1) for i, x in texts.items()]
    folder = new_path(spark, "corpus")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    save("documents", rows + rows[5:6], SCHEMA)
    save("labels", [], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, item), (2, "w1"), (3, None), (None, "x")], "item_id long, text string")
    return folder, texts


def test_stages_decide_and_keep_the_rest(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    gone = {"toxicity": set(), "line dedup": set(), "near copies": {20, 21}, "benchmark decontamination": {22}}
    for name, lost in gone.items():
        out = stages[name](spark, docs, folder)
        rows = out.collect()
        assert out.columns == docs.columns and out.limit(0).count() == 0
        assert sorted(r.doc_id for r in rows) == sorted([*(texts.keys() - lost), 5]), name
        assert {(r.hashes, r.shift) for r in rows} == {("h", 1)}
        held = [r.doc_id for r in rows if SHARED in (r.text or "")]
        assert held == [45] if name == "line dedup" else len(held) == 6
        assert stages[name](spark, docs.limit(0), folder).count() == 0


def test_whole_run_mixes_what_is_left(spark, tables):
    folder, texts = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in rows}
    assert found and found <= texts.keys() - {20, 21, 22, 30, 31, 32}
    assert all(0 < r.taken <= 3 * len(r.text.split()) for r in rows)

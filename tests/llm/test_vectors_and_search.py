"""Whitening, near vectors and ranked search against plain versions, on made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from cellshare.llm.near_vectors import near_vectors
from cellshare.llm.ranked_search import rank_documents
from cellshare.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, label int, x string, entry int, cell int, n string"
ODD = [None, [], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0]]


def _vectors(spark, vectors, labels=(1,)):
    rows = [(i, v, labels[i % len(labels)], "x", 1, 2, "n") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


@pytest.fixture(scope="module")
def cloud():
    """Vectors of 12 entries with different spread, one of them constant."""
    rng = np.random.default_rng(4)
    found = rng.normal(size=(200, 12)) * np.arange(1, 13) / 4
    found[:, 3] = 0.5
    return found.astype(np.float32).tolist()


def test_whitening_matches_eigenvectors(spark, cloud):
    rows = [*cloud, cloud[0], cloud[0], *ODD[2:], None]
    found = whiten(_vectors(spark, rows)).collect()
    x = np.floor(np.array(rows[:202]).astype(float) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(found) == 4 * 202 and {r.n for r in found} == {n}
    for r in found:
        value, axis = values[-r.component], axes[:, -r.component]
        assert r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((x[r.vec_id] - sums / n) @ axis) / math.sqrt(value), abs=1e-9)
        assert r.explained == pytest.approx(value / values.sum())
        assert r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(_vectors(spark, [])).count() == 0
    assert whiten(_vectors(spark, [[1.0, 2.0], [1.0, 2.0], None])).count() == 0
    assert {r.component for r in whiten(_vectors(spark, [[1.0, 2.0], [2.0], [1.0, 4.0]])).collect()} == {1, 2}


def test_whitening_of_large_entries_stays_exact(spark):
    rows = whiten(_vectors(spark, [[2.0**30, 0.0], [-(2.0**30), 0.0], [2.0**10, 1.0]]), components=1).collect()
    assert [r.deviation for r in rows][:2] == [None, None]
    assert rows[2].deviation == (3 * 2**18 - 2**18) ** 2 + (3 * 256 - 256) ** 2


def _near_ones(seed=5, dims=16):
    """Random vectors, a chain of near ones, a dense group and exact copies."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=dims)
    chain = [base]
    for _ in range(12):
        chain.append(chain[-1] + rng.normal(size=dims) * 0.12)
    dense = [10 * (base[::-1] + rng.normal(size=dims) * 0.01) for _ in range(60)]
    return np.array([*rng.normal(size=(80, dims)), *chain, *dense, *[base] * 5]).astype(np.float32)


@pytest.mark.parametrize("block", [1024, 8])
def test_near_vectors_match_all_pairs(spark, block):
    vectors, labels = _near_ones(), (1, 1, 2, None)
    rows = [*vectors.tolist(), *ODD, [0.0] * 16]
    found = {r.vec_id: r for r in near_vectors(_vectors(spark, rows, labels), cosine=0.98, miss=1e-7, block=block).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.array([labels[i % 4] or 0 for i in range(len(unit))])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label > 0)[:, None]
    np.fill_diagonal(linked, False)
    least = np.arange(len(unit))
    for _ in least:
        least = np.minimum(least, np.where(linked, least, len(unit)).min(1))
    assert len(found) == len(rows)
    for i, r in found.items():
        links, component = (linked[i].sum(), least[i]) if i < len(unit) else (0, i)
        assert (r.n_links, r.component_id) == (links, component), i


def test_near_vectors_of_no_rows_and_without_ids(spark):
    assert near_vectors(_vectors(spark, [])).count() == 0
    one = _vectors(spark, [[1.0, 0.0], [2.0, 0.0], [3.0]]).selectExpr("nullif(vec_id, 0) as vec_id", "embedding", "label")
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_vectors(one).collect()) == [(0, 0, None), (1, 1, 1), (2, 1, 1)]


def _plain_ranking(docs, items, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda x: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (x or "").translate(lower))
    counts = [collections.Counter(terms(x)) for _, x in docs]
    total, length = sum(map(bool, counts)), sum(sum(x.values()) for x in counts)
    holding = collections.Counter(t for x in counts for t in x)
    out = set()
    for item, text in items:
        scores = []
        for (doc, _), found in zip(docs, counts, strict=True):
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                norm = 25 + 75 * sum(found.values()) * total // length
                score += weight * (10**9 * found[t] // (1000 * found[t] + 8 * norm)) if found[t] else 0
            scores.append((-score, doc))
        out |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k]) if score}
    return out


@pytest.mark.parametrize("block_terms", [1_000_000, 30])
def test_ranking_matches_a_plain_version(spark, block_terms):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["w", "É", "x-", "Ab", "z9 "]) + str(int(rng.expovariate(0.1))) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(150)] + [(150, None), (151, ""), (152, " ,.; "), (153, text(20_000))]
    docs += [(i + 200, docs[3][1]) for i in range(20)]
    items = [(i, text(12)) for i in range(12)] + [(12, None), (13, "unseen"), (14, docs[3][1])]
    tables = (
        spark.createDataFrame([(*x, "t", 1, "r") for x in docs], "doc_id long, text string, term string, score int, rank string"),
        spark.createDataFrame([(*x, "t") for x in items + items[:2]], "item_id long, text string, term string"),
    )
    found = rank_documents(*tables, k=10, block_terms=block_terms).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _plain_ranking(docs, items, 10)
    assert rank_documents(tables[0].limit(0), tables[1]).count() == 0
    assert rank_documents(tables[0], tables[1].limit(0)).count() == 0
